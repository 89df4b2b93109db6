-- The counts that approx_active_accounts estimates.
WITH used AS (
    SELECT DISTINCT feature_name, date_trunc('month', usage_date)::DATE AS month_start, account_id
    FROM typed_feature_usage JOIN subscriptions USING (subscription_id)
    WHERE feature_name IS NOT NULL AND usage_date IS NOT NULL AND account_id IS NOT NULL
)
SELECT feature_name, month_start, count(*) AS active_accounts, (
    SELECT count(DISTINCT account_id) FROM used WHERE feature_name = u.feature_name AND month_start <= u.month_start
) AS accounts_to_date
FROM used u
GROUP BY feature_name, month_start
