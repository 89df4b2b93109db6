SELECT account_id, min(churn_date) AS event_churn_date
FROM typed_churn_events
WHERE account_id IS NOT NULL AND churn_date IS NOT NULL
GROUP BY account_id
