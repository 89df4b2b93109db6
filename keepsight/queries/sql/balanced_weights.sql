SELECT account_id, churn_flag::INTEGER AS label,
    count(*) OVER () / (count(DISTINCT churn_flag) OVER () * count(*) OVER (PARTITION BY churn_flag)) AS weight
FROM typed_accounts
