-- Each account at every month start on which it was a customer.
SELECT account_id,
    cutoff - INTERVAL 24 HOUR AS snapshot_date,
    cutoff,
    greatest(date_sub('day', signup_date, snapshot_date), 0) AS account_age_days
FROM typed_accounts a
JOIN churn_dates USING (account_id)
JOIN generate_series(TIMESTAMP '2023-02-01', TIMESTAMP '2025-01-01', INTERVAL 1 MONTH) months(cutoff)
    ON signup_date < cutoff
WHERE NOT a.churn_flag OR churn_date >= cutoff
