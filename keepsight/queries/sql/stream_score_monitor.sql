SELECT l.model_name, l.scored_at::DATE AS score_day, count(*) AS logged_rows,
    count(*) - count(c.score) AS unusable_rows,
    avg(c.score) AS mean_score,
    count(*) FILTER (NOT positive AND c.score < 0.5) AS tn,
    count(*) FILTER (NOT positive AND c.score >= 0.5) AS fp,
    count(*) FILTER (positive AND c.score < 0.5) AS fn,
    count(*) FILTER (positive AND c.score >= 0.5) AS tp,
    2 * tp / greatest(2 * tp + fp + fn, 1) AS f1
FROM score_log l LEFT JOIN logged_cases c USING (score_id)
GROUP BY l.model_name, score_day
