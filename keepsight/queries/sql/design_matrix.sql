WITH elements AS (
    SELECT account_id, feature_index, if(is_flag, amount, (coalesce(amount, fill_number) - mean) / scale) AS element
    FROM feature_values JOIN design_columns USING (feature)
    UNION ALL
    SELECT account_id, feature_index, indicator FROM one_hot_encode JOIN design_columns USING (feature)
)
SELECT account_id, churn_flag::INTEGER AS label, account_id IN (SELECT account_id FROM fitting_accounts) AS is_fitting,
    list(element ORDER BY feature_index) AS features
FROM elements JOIN typed_accounts USING (account_id)
GROUP BY account_id, churn_flag
