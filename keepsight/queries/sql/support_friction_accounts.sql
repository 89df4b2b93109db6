SELECT account_id, plan_tier, churn_flag, ticket_count, total_usage_count, tickets_per_usage,
    smaller / tier_size AS share_below
FROM (
    SELECT *, rank() OVER (PARTITION BY plan_tier ORDER BY tickets_per_usage) - 1 AS smaller,
        count(*) OVER (PARTITION BY plan_tier) AS tier_size
    FROM account_features
    WHERE plan_tier IS NOT NULL
)
WHERE 10 * smaller >= 9 * tier_size
