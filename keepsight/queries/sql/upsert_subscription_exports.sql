SELECT * EXCLUDE (delivery),
    CASE
        WHEN delivery IS NULL THEN 'kept'
        WHEN bool_or(delivery IS NULL) OVER (PARTITION BY subscription_id) THEN 'updated'
        ELSE 'inserted'
    END AS merge_action
FROM (
    SELECT * FROM typed_subscriptions
    UNION ALL BY NAME SELECT * FROM delivered_subscriptions WHERE subscription_id IS NOT NULL
)
QUALIFY rank() OVER (PARTITION BY subscription_id ORDER BY delivery DESC NULLS LAST) = 1
