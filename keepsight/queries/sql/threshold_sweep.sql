SELECT model_name, split_name, threshold_pct::INTEGER AS threshold_pct, threshold,
    count(*) FILTER (NOT positive AND score < threshold) AS tn,
    count(*) FILTER (NOT positive AND score >= threshold) AS fp,
    count(*) FILTER (positive AND score < threshold) AS fn,
    count(*) FILTER (positive AND score >= threshold) AS tp,
    2 * tp / greatest(2 * tp + fp + fn, 1) AS f1
FROM (SELECT *, unnest(range(5, 96)) AS threshold_pct, threshold_pct / 100 AS threshold FROM logged_cases)
GROUP BY model_name, split_name, threshold_pct, threshold
