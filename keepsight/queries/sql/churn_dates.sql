SELECT account_id, churn_flag, event_churn_date, subscription_churn_date,
    least(event_churn_date, subscription_churn_date) AS churn_date
FROM typed_accounts
LEFT JOIN first_churn_event USING (account_id)
LEFT JOIN first_subscription_churn USING (account_id)
