SELECT subscription_id, account_id, is_trial, upgrade_flag, downgrade_flag, churn_flag, auto_renew_flag
FROM typed_subscriptions
