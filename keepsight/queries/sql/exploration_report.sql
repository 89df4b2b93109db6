SELECT 'table_overview' AS section, *
FROM (SELECT table_name AS item, COLUMNS(* EXCLUDE (table_name))::DOUBLE FROM table_overview)
UNPIVOT INCLUDE NULLS (amount FOR metric IN (COLUMNS(* EXCLUDE (item))))
UNION ALL
SELECT 'target_distribution', *
FROM (
    SELECT if(churn_flag, 'churned', 'retained') AS item, COLUMNS(* EXCLUDE (churn_flag))::DOUBLE
    FROM target_distribution
)
UNPIVOT INCLUDE NULLS (amount FOR metric IN (COLUMNS(* EXCLUDE (item))))
UNION ALL
SELECT 'churn_rate_by_segment', *
FROM (
    SELECT segment_column || '=' || segment_value AS item, COLUMNS(* EXCLUDE (segment_column, segment_value))::DOUBLE
    FROM churn_rate_by_segment
)
UNPIVOT INCLUDE NULLS (amount FOR metric IN (COLUMNS(* EXCLUDE (item))))
UNION ALL
SELECT 'top_spread_features', *
FROM (SELECT feature AS item, COLUMNS(* EXCLUDE (feature))::DOUBLE FROM top_spread_features)
UNPIVOT INCLUDE NULLS (amount FOR metric IN (COLUMNS(* EXCLUDE (item))))
