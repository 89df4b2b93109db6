SELECT account_id, tickets_per_month, usage_per_day, error_rate, account_activity_score, errors_per_day,
    tickets_per_usage, tickets_per_feature, duration_per_month, arr_per_subscription
FROM account_features
