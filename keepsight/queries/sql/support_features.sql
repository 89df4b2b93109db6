SELECT * FROM ticket_submission_features FULL JOIN ticket_resolution_features USING (account_id)
