SELECT model_name, split_name, count(*) AS case_count, count(*) FILTER (positive) AS positive_count,
    coalesce(avg(precision_here) FILTER (positive), 0) AS average_precision
FROM (
    SELECT *, avg(positive::INTEGER) OVER (PARTITION BY model_name, split_name ORDER BY score DESC) AS precision_here
    FROM logged_cases
)
GROUP BY model_name, split_name
