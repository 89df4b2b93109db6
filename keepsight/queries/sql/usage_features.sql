SELECT account_id,
    coalesce(sum(usage_count), 0)::BIGINT AS total_usage_count,
    avg(usage_count) AS avg_usage_count,
    coalesce(sum(usage_duration_secs), 0)::BIGINT AS total_usage_duration_secs,
    avg(usage_duration_secs) AS avg_usage_duration_secs,
    count(DISTINCT feature_name) AS unique_features_used,
    coalesce(sum(error_count), 0)::BIGINT AS total_error_count,
    avg(error_count) AS avg_error_count,
    count(*) FILTER (is_beta_feature) / count(*) AS beta_feature_rate,
    count(usage_id) AS usage_event_count,
    count(usage_id) > 0 AS has_usage
FROM usage_at_snapshot
GROUP BY account_id
