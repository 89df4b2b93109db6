SELECT * EXCLUDE (merge_action) FROM upsert_subscription_exports
