SELECT *
FROM (
    SELECT account_id, feature, unnest(['imputed', 'scaled']) AS step,
        unnest([coalesce(amount, fill_number), (coalesce(amount, fill_number) - mean) / scale]) AS amount
    FROM feature_values JOIN numeric_inputs USING (feature)
)
PIVOT (any_value(amount) FOR feature IN (
    seats, account_age_days, avg_mrr, max_mrr, avg_arr, max_arr, total_arr, avg_seats, max_seats, subscription_count,
    auto_renew_rate, trial_rate, monthly_billing_rate, annual_billing_rate, total_usage_count, avg_usage_count,
    total_usage_duration_secs, avg_usage_duration_secs, unique_features_used, total_error_count, avg_error_count,
    beta_feature_rate, usage_event_count, ticket_count, urgent_ticket_rate, high_priority_ticket_rate,
    medium_priority_ticket_rate, low_priority_ticket_rate, avg_resolution_hours, max_resolution_hours,
    avg_first_response_minutes, avg_satisfaction_score, min_satisfaction_score, escalation_rate, tickets_per_month,
    usage_per_day, error_rate, account_activity_score, errors_per_day, tickets_per_usage, tickets_per_feature,
    duration_per_month, arr_per_subscription
))
