SELECT max(moment)::DATE::TIMESTAMP AS observation_end
FROM (
    SELECT signup_date AS moment FROM typed_accounts
    UNION ALL SELECT unnest([start_date, end_date]) FROM typed_subscriptions
    UNION ALL SELECT unnest([submitted_at, closed_at]) FROM typed_support_tickets
    UNION ALL SELECT usage_date FROM typed_feature_usage
    UNION ALL SELECT churn_date FROM typed_churn_events
)
