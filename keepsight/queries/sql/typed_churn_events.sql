SELECT * REPLACE ($time(churn_date) AS churn_date, $number(refund_amount) AS refund_amount)
FROM churn_events
