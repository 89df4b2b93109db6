SELECT model_name, account_id, score
FROM score_log JOIN typed_accounts USING (account_id)
WHERE score BETWEEN 0 AND 1 AND NOT churn_flag
QUALIFY row_number() OVER (PARTITION BY model_name, account_id ORDER BY scored_at DESC, score_id DESC) = 1
