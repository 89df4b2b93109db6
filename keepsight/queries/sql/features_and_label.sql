SELECT account_id, churn_flag::INTEGER AS label, * EXCLUDE (account_id, account_name, churn_flag)
FROM account_features
