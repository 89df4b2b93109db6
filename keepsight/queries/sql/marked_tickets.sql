SELECT t.*, snapshot_date,
    coalesce(submitted_at < cutoff, false) AS submitted_before,
    coalesce(closed_at < cutoff, false) AS closed_before
FROM typed_support_tickets t JOIN account_snapshots USING (account_id)
WHERE submitted_before OR closed_before
