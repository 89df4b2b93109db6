SELECT
    $field(account_id) AS account_id,
    $field(account_name) AS account_name,
    $field(industry) AS industry,
    $field(country) AS country,
    $time($field(signup_date)) AS signup_date,
    $field(referral_source) AS referral_source,
    $field(plan_tier) AS plan_tier,
    $integer($field(seats)) AS seats,
    $flag($field(is_trial)) AS is_trial,
    $flag($field(churn_flag)) AS churn_flag,
    delivery
FROM csv_records WHERE table_name = 'accounts'
