WITH typed_accounts AS (
    SELECT * EXCLUDE (delivery) FROM delivered_accounts
    WHERE account_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY delivery DESC) = 1
),
typed_subscriptions AS (SELECT * FROM delivered_subscriptions),
typed_feature_usage AS (SELECT * FROM delivered_feature_usage),
typed_support_tickets AS (SELECT * FROM delivered_support_tickets),
typed_churn_events AS (SELECT * FROM delivered_churn_events)
SELECT * FROM ($over_these_tables(account_features))
