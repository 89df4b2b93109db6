SELECT * EXCLUDE (delivery)
FROM (
    SELECT * FROM typed_feature_usage
    UNION ALL BY NAME SELECT * FROM delivered_feature_usage WHERE usage_id IS NOT NULL
)
QUALIFY rank() OVER (PARTITION BY usage_id ORDER BY delivery DESC NULLS LAST) = 1
