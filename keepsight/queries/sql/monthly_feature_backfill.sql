WITH started AS (
    SELECT s.*, cutoff
    FROM monthly_snapshots JOIN typed_subscriptions s USING (account_id)
    WHERE start_date < cutoff
),
revenue AS (
    SELECT account_id, cutoff, count(subscription_id) AS subscription_count, coalesce(sum(arr_amount), 0) AS total_arr
    FROM started GROUP BY ALL
),
used AS (
    SELECT account_id, cutoff, count(usage_id) AS usage_event_count, sum(usage_count) AS total_usage_count,
        sum(error_count) AS total_error_count, count(DISTINCT feature_name) AS unique_features_used
    FROM started JOIN typed_feature_usage USING (subscription_id)
    WHERE usage_date < cutoff
    GROUP BY ALL
),
support AS (
    SELECT account_id, cutoff, count(ticket_id) FILTER (submitted_at < cutoff) AS ticket_count,
        avg(satisfaction_score) FILTER (closed_at < cutoff) AS avg_satisfaction_score
    FROM monthly_snapshots JOIN typed_support_tickets USING (account_id)
    GROUP BY account_id, cutoff
)
SELECT account_id, cutoff::DATE AS cutoff_date, account_age_days,
    coalesce(subscription_count, 0) AS subscription_count,
    total_arr,
    coalesce(usage_event_count, 0) AS usage_event_count,
    coalesce(total_usage_count, 0)::BIGINT AS total_usage_count,
    coalesce(total_error_count, 0)::BIGINT AS total_error_count,
    coalesce(unique_features_used, 0) AS unique_features_used,
    coalesce(ticket_count, 0) AS ticket_count,
    avg_satisfaction_score
FROM monthly_snapshots
LEFT JOIN revenue USING (account_id, cutoff)
LEFT JOIN used USING (account_id, cutoff)
LEFT JOIN support USING (account_id, cutoff)
