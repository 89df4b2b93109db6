-- For each typed record: its file, its cells, its flags and its times.
SELECT delivery[2] AS file_path, list_value(UNPACK(COLUMNS(*)::VARCHAR)) AS cells,
    [is_trial, churn_flag] AS flags, [signup_date] AS times
FROM delivered_accounts
UNION ALL
SELECT delivery[2], list_value(UNPACK(COLUMNS(*)::VARCHAR)),
    [is_trial, upgrade_flag, downgrade_flag, churn_flag, auto_renew_flag], [start_date, end_date]
FROM delivered_subscriptions
UNION ALL
SELECT delivery[2], list_value(UNPACK(COLUMNS(*)::VARCHAR)), [is_beta_feature], [usage_date]
FROM delivered_feature_usage
UNION ALL
SELECT delivery[2], list_value(UNPACK(COLUMNS(*)::VARCHAR)), [escalation_flag], [submitted_at, closed_at]
FROM delivered_support_tickets
UNION ALL
SELECT delivery[2], list_value(UNPACK(COLUMNS(*)::VARCHAR)), [false], [churn_date]
FROM delivered_churn_events
