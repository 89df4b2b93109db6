SELECT s.*, snapshot_date
FROM typed_subscriptions s JOIN account_snapshots USING (account_id)
WHERE start_date < cutoff
