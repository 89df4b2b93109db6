SELECT ticket_id, account_id, submitted_at, closed_at FROM typed_support_tickets
