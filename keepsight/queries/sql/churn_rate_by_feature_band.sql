WITH banded AS (
    SELECT *, CASE WHEN amount IS NULL THEN 0 ELSE
        1 + 10 * (rank() OVER (PARTITION BY feature ORDER BY amount NULLS LAST) - 1)
            // count(amount) OVER (PARTITION BY feature)
    END::INTEGER AS band
    FROM feature_values
    WHERE feature IN (
        'seats', 'account_age_days', 'max_seats', 'subscription_count', 'total_usage_count',
        'total_usage_duration_secs', 'unique_features_used', 'total_error_count', 'usage_event_count', 'ticket_count'
    )
)
SELECT feature, band, count(*) AS account_count, count(*) FILTER (churn_flag) AS churned_count,
    churned_count / account_count AS churn_rate, min(amount)::BIGINT AS min_value, max(amount)::BIGINT AS max_value
FROM banded
GROUP BY feature, band
