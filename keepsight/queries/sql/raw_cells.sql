-- Every cell of the five stored tables, as text. A row that isn't real keeps an empty table's columns.
SELECT 'accounts' AS table_name, *
FROM (SELECT true AS is_real, COLUMNS(*)::VARCHAR FROM accounts UNION ALL BY NAME SELECT false AS is_real)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (is_real))))
UNION ALL
SELECT 'subscriptions' AS table_name, *
FROM (SELECT true AS is_real, COLUMNS(*)::VARCHAR FROM subscriptions UNION ALL BY NAME SELECT false AS is_real)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (is_real))))
UNION ALL
SELECT 'feature_usage' AS table_name, *
FROM (SELECT true AS is_real, COLUMNS(*)::VARCHAR FROM feature_usage UNION ALL BY NAME SELECT false AS is_real)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (is_real))))
UNION ALL
SELECT 'support_tickets' AS table_name, *
FROM (SELECT true AS is_real, COLUMNS(*)::VARCHAR FROM support_tickets UNION ALL BY NAME SELECT false AS is_real)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (is_real))))
UNION ALL
SELECT 'churn_events' AS table_name, *
FROM (SELECT true AS is_real, COLUMNS(*)::VARCHAR FROM churn_events UNION ALL BY NAME SELECT false AS is_real)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (is_real))))
