SELECT * REPLACE ($time(usage_date) AS usage_date, $flag(is_beta_feature) AS is_beta_feature)
FROM feature_usage
