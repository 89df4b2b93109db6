SELECT cohort_month, month_offset::INTEGER AS month_offset, count(*) AS cohort_accounts,
    count(*) FILTER (NOT churn_flag OR date_diff('month', cohort_month, churn_date) > month_offset)
        AS remaining_accounts,
    remaining_accounts / cohort_accounts AS retention_rate
FROM (
    SELECT date_trunc('month', signup_date)::DATE AS cohort_month, a.churn_flag, churn_date,
        unnest(generate_series(0, date_diff('month', signup_date, DATE '2024-12-01'))) AS month_offset
    FROM typed_accounts a JOIN churn_dates USING (account_id)
    WHERE NOT a.churn_flag OR churn_date IS NOT NULL
)
GROUP BY cohort_month, month_offset
