SELECT model_name, industry, count(*) AS account_count, sum(arr) AS open_arr, sum(score * arr) AS expected_lost_arr,
    count(*) FILTER (score >= 0.5) AS flagged_accounts, sum(if(score >= 0.5, arr, 0)) AS flagged_arr
FROM (
    SELECT model_name, industry, score, (
        SELECT coalesce(sum(arr_amount), 0) FROM typed_subscriptions
        WHERE account_id = a.account_id AND start_date IS NOT NULL AND end_date IS NULL
    ) AS arr
    FROM current_scores JOIN typed_accounts a USING (account_id)
    WHERE industry IS NOT NULL
)
GROUP BY model_name, industry
