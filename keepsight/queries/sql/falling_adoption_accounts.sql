SELECT account_id, churn_flag,
    coalesce(sum(usage_count) FILTER (NOT is_recent), 0)::BIGINT AS prior_usage,
    coalesce(sum(usage_count) FILTER (is_recent), 0)::BIGINT AS recent_usage,
    recent_usage / nullif(prior_usage, 0) AS usage_ratio,
    count(DISTINCT feature_name) FILTER (NOT is_recent) AS prior_features,
    count(DISTINCT feature_name) FILTER (is_recent) AS recent_features
FROM (
    SELECT *, usage_date >= cutoff - INTERVAL 30 DAY AS is_recent
    FROM usage_at_snapshot JOIN account_snapshots USING (account_id) JOIN typed_accounts USING (account_id)
    WHERE usage_date >= cutoff - INTERVAL 60 DAY
)
GROUP BY account_id, churn_flag
HAVING prior_usage > 0 AND 2 * recent_usage <= prior_usage
