SELECT segment_column, segment_value, account_count,
    part / whole AS churn_rate,
    $percent(part) AS churn_rate_pct,
    CASE WHEN whole > 0 THEN rank() OVER (PARTITION BY segment_column ORDER BY churn_rate DESC NULLS LAST) END::INTEGER
        AS rate_rank
FROM (
    SELECT segment_column, segment_value, count(*) AS account_count,
        count(*) FILTER ($flag(churn_flag)) AS part, nullif(count(churn_flag), 0) AS whole
    FROM accounts UNPIVOT (segment_value FOR segment_column IN (industry, plan_tier))
    GROUP BY segment_column, segment_value
)
