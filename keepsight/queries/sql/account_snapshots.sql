SELECT account_id, snapshot_date, snapshot_date + INTERVAL 24 HOUR AS cutoff,
    if(signup_date > snapshot_date, 0, date_sub('day', signup_date, snapshot_date)) AS account_age_days
FROM (
    SELECT account_id, signup_date, CASE
        WHEN a.churn_flag AND churn_date IS NOT NULL THEN churn_date - INTERVAL 24 HOUR
        ELSE (SELECT * FROM observation_end)
    END AS snapshot_date
    FROM typed_accounts a JOIN churn_dates USING (account_id)
)
