WITH ranked AS (
    SELECT *,
        (rank() OVER (segment ORDER BY score) + count(*) OVER (segment ORDER BY score)) / 2 AS mean_rank,
        avg(positive::INTEGER) OVER (segment ORDER BY score DESC) AS precision_here
    FROM logged_cases UNPIVOT (segment_value FOR segment_column IN (industry, plan_tier))
    JOIN best_threshold USING (model_name)
    WHERE split_name = 'test'
    WINDOW segment AS (PARTITION BY model_name, segment_column, segment_value)
)
SELECT model_name, segment_column, segment_value, threshold,
    count(*) FILTER (NOT positive AND score < threshold) AS tn,
    count(*) FILTER (NOT positive AND score >= threshold) AS fp,
    count(*) FILTER (positive AND score < threshold) AS fn,
    count(*) FILTER (positive AND score >= threshold) AS tp,
    (tp + tn) / count(*) AS accuracy,
    tp / greatest(tp + fp, 1) AS precision,
    tp / greatest(tp + fn, 1) AS recall,
    2 * tp / greatest(2 * tp + fp + fn, 1) AS f1,
    (sum(mean_rank) FILTER (positive) - (tp + fn) * (tp + fn + 1) / 2) / nullif((tp + fn) * (tn + fp), 0) AS roc_auc,
    coalesce(avg(precision_here) FILTER (positive), 0) AS average_precision
FROM ranked
GROUP BY model_name, segment_column, segment_value, threshold
