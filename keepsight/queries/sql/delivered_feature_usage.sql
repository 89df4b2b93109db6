SELECT
    $field(usage_id) AS usage_id,
    $field(subscription_id) AS subscription_id,
    $time($field(usage_date)) AS usage_date,
    $field(feature_name) AS feature_name,
    $integer($field(usage_count)) AS usage_count,
    $integer($field(usage_duration_secs)) AS usage_duration_secs,
    $integer($field(error_count)) AS error_count,
    $flag($field(is_beta_feature)) AS is_beta_feature,
    delivery
FROM csv_records WHERE table_name = 'feature_usage'
