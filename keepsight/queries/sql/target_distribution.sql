SELECT churn_flag, part AS account_count, part / whole AS share, $percent(part) AS share_pct
FROM (
    SELECT $flag(churn_flag) AS churn_flag, count(*) AS part, sum(count(*)) OVER () AS whole
    FROM accounts
    WHERE churn_flag IS NOT NULL
    GROUP BY 1
)
