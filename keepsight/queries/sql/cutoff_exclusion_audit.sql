WITH judged AS (
    SELECT 'subscriptions' AS table_name, cutoff IS NOT NULL AS linked, start_date AS moment, moment < cutoff AS kept
    FROM typed_subscriptions LEFT JOIN account_snapshots USING (account_id)
    UNION ALL
    SELECT 'support_tickets', cutoff IS NOT NULL, submitted_at, submitted_at < cutoff
    FROM typed_support_tickets LEFT JOIN account_snapshots USING (account_id)
    UNION ALL
    SELECT 'feature_usage',
        EXISTS (SELECT 1 FROM subscriptions JOIN accounts USING (account_id) WHERE subscription_id = u.subscription_id),
        usage_date,
        EXISTS (SELECT 1 FROM usage_at_snapshot WHERE subscription_id = u.subscription_id AND usage_date = u.usage_date)
    FROM typed_feature_usage u
),
outcomes AS (
    SELECT table_name, 1 AS counted, CASE
        WHEN NOT linked THEN 'unlinked' WHEN moment IS NULL THEN 'no_time' WHEN kept THEN 'kept' ELSE 'after_cutoff'
    END AS outcome
    FROM judged
    UNION ALL
    SELECT table_name, NULL, unnest(['unlinked', 'no_time', 'kept', 'after_cutoff'])
    FROM (VALUES ('subscriptions'), ('feature_usage'), ('support_tickets')) audited(table_name)
)
SELECT table_name, outcome, count(counted) AS row_count FROM outcomes GROUP BY ALL
