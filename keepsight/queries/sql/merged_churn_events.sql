SELECT * FROM typed_churn_events UNION ALL SELECT * EXCLUDE (delivery) FROM delivered_churn_events
