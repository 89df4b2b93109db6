SELECT score_log.*, churn_flag AS positive, industry, plan_tier
FROM score_log JOIN typed_accounts USING (account_id)
WHERE score BETWEEN 0 AND 1
