WITH used AS (
    SELECT subscription_id, usage_date::DATE AS used_on, usage_count
    FROM typed_feature_usage
    WHERE subscription_id IS NOT NULL AND usage_date IS NOT NULL
),
starts AS (
    SELECT DISTINCT subscription_id, used_on AS first_day
    FROM used u
    WHERE NOT EXISTS (
        SELECT 1 FROM used WHERE subscription_id = u.subscription_id AND u.used_on - used_on BETWEEN 1 AND 30
    )
)
SELECT u.subscription_id, first_day, max(used_on) AS last_day, count(DISTINCT used_on) AS active_days,
    count(*) AS row_count, coalesce(sum(usage_count), 0)::BIGINT AS total_usage_count
FROM used u ASOF JOIN starts s ON u.subscription_id = s.subscription_id AND used_on >= first_day
GROUP BY u.subscription_id, first_day
