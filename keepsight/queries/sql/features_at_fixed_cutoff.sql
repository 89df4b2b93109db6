WITH account_snapshots AS (SELECT * FROM monthly_snapshots WHERE cutoff = TIMESTAMP '2024-07-01')
SELECT account_id,
    (f.churn_flag AND churn_date < TIMESTAMP '2024-07-01' + INTERVAL 90 DAY)::INTEGER AS label,
    f.* EXCLUDE (account_id, account_name, churn_flag)
FROM ($over_these_tables(account_features)) f JOIN churn_dates USING (account_id)
