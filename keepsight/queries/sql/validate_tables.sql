WITH verdicts AS (
    SELECT table_name, column_name, is_real, 'null_key' AS check_name, cell IS NULL AS failed
    FROM raw_cells WHERE ends_with(column_name, '_id')
    UNION ALL
    SELECT table_name, column_name, is_real, 'repeated_key',
        cell IS NOT NULL AND row_number() OVER (PARTITION BY table_name, cell) > 1
    FROM raw_cells
    WHERE table_name || '.' || column_name IN (
        'accounts.account_id', 'subscriptions.subscription_id', 'feature_usage.usage_id', 'support_tickets.ticket_id'
    )
    UNION ALL
    SELECT table_name, column_name, is_real, 'unknown_key',
        cell IS NOT NULL AND NOT EXISTS (SELECT 1 FROM accounts WHERE account_id = cell)
    FROM raw_cells WHERE column_name = 'account_id' AND table_name <> 'accounts'
    UNION ALL
    SELECT table_name, column_name, is_real, 'unknown_key',
        cell IS NOT NULL AND NOT EXISTS (SELECT 1 FROM subscriptions WHERE subscription_id = cell)
    FROM raw_cells WHERE column_name = 'subscription_id' AND table_name = 'feature_usage'
    UNION ALL
    SELECT table_name, column_name, is_real, 'bad_time', cell IS NOT NULL AND $time(cell) IS NULL
    FROM raw_cells WHERE regexp_matches(column_name, '_(date|at)$')
    UNION ALL
    SELECT table_name, column_name, is_real, 'bad_flag',
        lower($strip(cell)) NOT IN ('true', 'false', '1', '0', 'yes', 'no')
    FROM raw_cells WHERE regexp_matches(column_name, '^is_|_flag$')
)
SELECT table_name, column_name, check_name, count(*) FILTER (is_real) AS checked_rows,
    count(*) FILTER (is_real AND failed) AS failed_rows, failed_rows = 0 AS passed
FROM verdicts
GROUP BY table_name, column_name, check_name
