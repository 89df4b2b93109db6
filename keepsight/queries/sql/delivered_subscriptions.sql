SELECT
    $field(subscription_id) AS subscription_id,
    $field(account_id) AS account_id,
    $time($field(start_date)) AS start_date,
    $time($field(end_date)) AS end_date,
    $field(plan_tier) AS plan_tier,
    $integer($field(seats)) AS seats,
    $real($field(mrr_amount)) AS mrr_amount,
    $real($field(arr_amount)) AS arr_amount,
    $flag($field(is_trial)) AS is_trial,
    $flag($field(upgrade_flag)) AS upgrade_flag,
    $flag($field(downgrade_flag)) AS downgrade_flag,
    $flag($field(churn_flag)) AS churn_flag,
    $field(billing_frequency) AS billing_frequency,
    $flag($field(auto_renew_flag)) AS auto_renew_flag,
    delivery
FROM csv_records WHERE table_name = 'subscriptions'
