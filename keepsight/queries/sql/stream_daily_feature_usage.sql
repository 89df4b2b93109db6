SELECT usage_date::DATE AS usage_day, feature_name, count(*) AS row_count,
    count(*) FILTER (is_beta_feature) AS beta_rows,
    coalesce(sum(usage_count), 0)::BIGINT AS total_usage_count,
    coalesce(sum(usage_duration_secs), 0)::BIGINT AS total_usage_duration_secs,
    coalesce(sum(error_count), 0)::BIGINT AS total_error_count,
    total_error_count / greatest(total_usage_count, 1) AS error_rate
FROM typed_feature_usage
WHERE usage_date IS NOT NULL AND feature_name IS NOT NULL
GROUP BY usage_day, feature_name
