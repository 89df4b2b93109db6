SELECT month_start, churn_reason, count(*) AS event_count,
    count(*) / sum(count(*)) OVER (PARTITION BY month_start) AS month_share,
    count(DISTINCT account_id) AS account_count,
    count(DISTINCT account_id) FILTER (churn_flag) AS churned_accounts,
    coalesce(sum(refund_amount), 0) AS total_refund
FROM (
    SELECT account_id, churn_flag, refund_amount, date_trunc('month', churn_date)::DATE AS month_start,
        coalesce(churn_reason, 'unknown') AS churn_reason
    FROM typed_churn_events JOIN typed_accounts USING (account_id)
    WHERE churn_date IS NOT NULL
)
GROUP BY month_start, churn_reason
