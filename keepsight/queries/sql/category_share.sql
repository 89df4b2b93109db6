SELECT subscription_id, feature_name, count(*) AS row_count, group_rows, row_count / group_rows AS share
FROM feature_usage
JOIN (SELECT subscription_id, count(*) AS group_rows FROM feature_usage GROUP BY ALL) USING (subscription_id)
WHERE feature_name IS NOT NULL
GROUP BY subscription_id, feature_name, group_rows
