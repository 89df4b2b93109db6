SELECT * REPLACE (
    $time(start_date) AS start_date,
    $time(end_date) AS end_date,
    $number(mrr_amount) AS mrr_amount,
    $number(arr_amount) AS arr_amount,
    $flag(is_trial) AS is_trial,
    $flag(upgrade_flag) AS upgrade_flag,
    $flag(downgrade_flag) AS downgrade_flag,
    $flag(churn_flag) AS churn_flag,
    $flag(auto_renew_flag) AS auto_renew_flag
)
FROM subscriptions
