WITH filled AS (
    SELECT * EXCLUDE (signup_date, snapshot_date, cutoff) REPLACE (
        coalesce(subscription_count, 0) AS subscription_count,
        coalesce(has_upgrade, false) AS has_upgrade,
        coalesce(has_downgrade, false) AS has_downgrade,
        coalesce(auto_renew_rate, 0) AS auto_renew_rate,
        coalesce(trial_rate, 0) AS trial_rate,
        coalesce(monthly_billing_rate, 0) AS monthly_billing_rate,
        coalesce(annual_billing_rate, 0) AS annual_billing_rate,
        coalesce(total_usage_count, 0) AS total_usage_count,
        coalesce(total_usage_duration_secs, 0) AS total_usage_duration_secs,
        coalesce(unique_features_used, 0) AS unique_features_used,
        coalesce(total_error_count, 0) AS total_error_count,
        coalesce(beta_feature_rate, 0) AS beta_feature_rate,
        coalesce(usage_event_count, 0) AS usage_event_count,
        coalesce(has_usage, false) AS has_usage,
        coalesce(ticket_count, 0) AS ticket_count,
        coalesce(urgent_ticket_rate, 0) AS urgent_ticket_rate,
        coalesce(high_priority_ticket_rate, 0) AS high_priority_ticket_rate,
        coalesce(medium_priority_ticket_rate, 0) AS medium_priority_ticket_rate,
        coalesce(low_priority_ticket_rate, 0) AS low_priority_ticket_rate,
        coalesce(escalation_rate, 0) AS escalation_rate,
        coalesce(has_escalation, false) AS has_escalation
    ),
        CASE WHEN account_age_days < 1 THEN 1 ELSE account_age_days END AS age_days,
        CASE WHEN account_age_days < 30 THEN 1 ELSE account_age_days / 30 END AS age_months
    FROM typed_accounts
    JOIN account_snapshots USING (account_id)
    LEFT JOIN subscription_features USING (account_id)
    LEFT JOIN usage_features USING (account_id)
    LEFT JOIN support_features USING (account_id)
)
SELECT * EXCLUDE (age_days, age_months),
    ticket_count / age_months AS tickets_per_month,
    total_usage_count / age_days AS usage_per_day,
    total_error_count / greatest(total_usage_count, 1) AS error_rate,
    usage_per_day * unique_features_used AS account_activity_score,
    total_error_count / age_days AS errors_per_day,
    ticket_count / greatest(total_usage_count, 1) AS tickets_per_usage,
    ticket_count / greatest(unique_features_used, 1) AS tickets_per_feature,
    total_usage_duration_secs / age_months AS duration_per_month,
    total_arr / greatest(subscription_count, 1) AS arr_per_subscription
FROM filled
