SELECT account_id,
    avg(mrr_amount) AS avg_mrr,
    max(mrr_amount) AS max_mrr,
    avg(arr_amount) AS avg_arr,
    max(arr_amount) AS max_arr,
    coalesce(sum(arr_amount), 0) AS total_arr,
    avg(seats) AS avg_seats,
    max(seats) AS max_seats,
    count(subscription_id) AS subscription_count,
    bool_or(upgrade_flag) AS has_upgrade,
    bool_or(downgrade_flag) AS has_downgrade,
    count(*) FILTER (auto_renew_flag) / count(*) AS auto_renew_rate,
    count(*) FILTER (is_trial) / count(*) AS trial_rate,
    count(*) FILTER (billing_frequency = 'monthly') / count(*) AS monthly_billing_rate,
    count(*) FILTER (billing_frequency = 'annual') / count(*) AS annual_billing_rate
FROM subscriptions_at_snapshot
GROUP BY account_id
