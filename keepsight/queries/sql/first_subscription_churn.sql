SELECT account_id, min(end_date) AS subscription_churn_date
FROM typed_subscriptions
WHERE account_id IS NOT NULL AND churn_flag AND end_date IS NOT NULL
GROUP BY account_id
