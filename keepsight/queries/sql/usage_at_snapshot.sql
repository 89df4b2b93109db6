SELECT u.*, account_id
FROM typed_feature_usage u
JOIN subscriptions_at_snapshot USING (subscription_id)
JOIN account_snapshots USING (account_id)
WHERE usage_date < cutoff
