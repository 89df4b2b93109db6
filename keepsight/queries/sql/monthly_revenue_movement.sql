WITH months AS (
    SELECT opens, opens + INTERVAL 1 MONTH AS closes
    FROM generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2024-12-01', INTERVAL 1 MONTH) calendar(opens)
),
terms AS (
    SELECT account_id, start_date, coalesce(end_date, 'infinity') AS end_date,
        coalesce(round(mrr_amount::VARCHAR::DECIMAL(30, 12) * 100), 0)::BIGINT AS cents
    FROM typed_subscriptions SEMI JOIN accounts USING (account_id)
),
balances AS (
    SELECT opens, account_id,
        sum(if(start_date < opens AND end_date >= opens, cents, 0)) AS opening,
        sum(if(end_date >= closes, cents, 0)) AS closing,
        closing - opening AS change
    FROM months LEFT JOIN terms ON start_date < closes
    GROUP BY opens, account_id
)
SELECT opens::DATE AS month_start,
    sum(opening)::BIGINT AS opening_cents,
    sum(if(opening = 0, change, 0))::BIGINT AS new_cents,
    sum(if(opening <> 0 AND closing <> 0 AND change > 0, change, 0))::BIGINT AS expansion_cents,
    sum(if(opening <> 0 AND closing <> 0 AND change < 0, change, 0))::BIGINT AS contraction_cents,
    sum(if(opening <> 0 AND closing = 0, change, 0))::BIGINT AS lost_cents,
    sum(closing)::BIGINT AS closing_cents
FROM balances
GROUP BY opens
