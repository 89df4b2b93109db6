SELECT model_name, split_name, decile, count(*) AS case_count, count(*) FILTER (positive) AS positive_count,
    avg(score) AS mean_score,
    positive_count / case_count AS churn_rate,
    sum(positive_count) OVER (PARTITION BY model_name, split_name ORDER BY decile) / any_value(positives)
        AS cumulative_recall,
    churn_rate / any_value(positives / cases) AS lift
FROM (
    SELECT *, count(*) OVER whole AS cases, nullif(sum(positive::INTEGER) OVER whole, 0) AS positives,
        (1 + 10 * (row_number() OVER (whole ORDER BY score DESC, score_id) - 1) // cases)::INTEGER AS decile
    FROM logged_cases
    WINDOW whole AS (PARTITION BY model_name, split_name)
)
GROUP BY model_name, split_name, decile
