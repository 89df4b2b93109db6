SELECT feature_name,
    count(DISTINCT account_id) FILTER (churn_flag) AS churned_accounts,
    count(DISTINCT account_id) FILTER (NOT churn_flag) AS retained_accounts,
    churned_accounts / (SELECT nullif(count(*), 0) FROM typed_accounts WHERE churn_flag) AS churned_adoption,
    retained_accounts / (SELECT nullif(count(*), 0) FROM typed_accounts WHERE NOT churn_flag) AS retained_adoption,
    coalesce(sum(usage_count), 0)::BIGINT AS total_usage_count,
    coalesce(sum(error_count), 0)::BIGINT AS total_error_count,
    total_error_count / greatest(total_usage_count, 1) AS error_rate
FROM usage_at_snapshot JOIN typed_accounts USING (account_id)
WHERE feature_name IS NOT NULL
GROUP BY feature_name
