-- The Mann-Whitney form: equal scores share their mean rank.
SELECT model_name, split_name,
    count(*) FILTER (positive) AS positive_count,
    count(*) FILTER (NOT positive) AS negative_count,
    (sum(mean_rank) FILTER (positive) - positive_count * (positive_count + 1) / 2)
        / nullif(positive_count * negative_count, 0) AS roc_auc
FROM (
    SELECT *, (rank() OVER upwards + count(*) OVER upwards) / 2 AS mean_rank
    FROM logged_cases
    WINDOW upwards AS (PARTITION BY model_name, split_name ORDER BY score)
)
GROUP BY model_name, split_name
