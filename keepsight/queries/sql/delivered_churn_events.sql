SELECT
    $field(account_id) AS account_id,
    $time($field(churn_date)) AS churn_date,
    $field(churn_reason) AS churn_reason,
    $real($field(refund_amount)) AS refund_amount,
    $field(feedback_text) AS feedback_text,
    delivery
FROM csv_records WHERE table_name = 'churn_events'
