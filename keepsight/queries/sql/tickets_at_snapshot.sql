SELECT ticket_id, account_id, submitted_at, closed_at, snapshot_date, submitted_before, closed_before
FROM marked_tickets
