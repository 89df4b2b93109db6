SELECT *, nullif(regexp_extract(
    file_path, '(?:^|/)(accounts|subscriptions|feature_usage|support_tickets|churn_events)\.csv$', 1
), '') AS table_name
FROM export_files
WHERE ends_with(file_path, '.csv')
