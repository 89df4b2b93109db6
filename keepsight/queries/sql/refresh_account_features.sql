WITH typed_accounts AS (SELECT * FROM merged_accounts),
typed_subscriptions AS (SELECT * FROM merged_subscriptions),
typed_feature_usage AS (SELECT * FROM merged_feature_usage),
typed_support_tickets AS (SELECT * FROM merged_support_tickets),
typed_churn_events AS (SELECT * FROM merged_churn_events)
SELECT *, account_id NOT IN (SELECT account_id FROM accounts) AS is_new
FROM ($over_these_tables(account_features))
