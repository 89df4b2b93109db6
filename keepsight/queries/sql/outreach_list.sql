SELECT account_id, plan_tier,
    row_number() OVER (PARTITION BY plan_tier ORDER BY score DESC, account_id)::INTEGER AS risk_rank,
    score, account_name, total_arr, usage_per_day, unique_features_used, tickets_per_usage
FROM current_scores JOIN account_features USING (account_id)
WHERE model_name = 'usage_net' AND plan_tier IS NOT NULL
QUALIFY risk_rank <= 50
