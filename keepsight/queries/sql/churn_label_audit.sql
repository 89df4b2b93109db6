SELECT account_id, 'flag_without_date' AS finding, churn_date
FROM churn_dates WHERE churn_flag AND churn_date IS NULL
UNION
SELECT account_id, 'date_without_flag', churn_date
FROM churn_dates WHERE NOT churn_flag AND churn_date IS NOT NULL
UNION
SELECT account_id, 'sources_disagree', churn_date
FROM churn_dates WHERE churn_flag AND event_churn_date::DATE <> subscription_churn_date::DATE
UNION
SELECT account_id, 'churn_before_signup', churn_date
FROM churn_dates d JOIN typed_accounts USING (account_id) WHERE d.churn_flag AND churn_date < signup_date
UNION
SELECT account_id, 'usage_after_churn', churn_date
FROM churn_dates d JOIN typed_subscriptions USING (account_id) JOIN typed_feature_usage USING (subscription_id)
WHERE d.churn_flag AND usage_date >= churn_date
