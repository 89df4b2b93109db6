WITH sizes AS (
    SELECT count(*) AS n, count(*) FILTER (churn_flag) AS p,
        (2 * n + 4) // 5 AS held, (held + 1) // 2 AS test,
        (2 * held * p + n - 1) // (2 * n) AS held_p, (2 * test * held_p + held - 1) // (2 * held) AS test_p
    FROM typed_accounts
)
SELECT split_name, whole AS row_count, part AS churned_count, part / whole AS churn_rate, $percent(part) AS churn_rate_pct
FROM (
    SELECT unnest(['train', 'validation', 'test']) AS split_name,
        unnest([n - held, held - test, test]) AS whole,
        unnest([p - held_p, held_p - test_p, test_p]) AS part
    FROM sizes
)
WHERE whole > 0
