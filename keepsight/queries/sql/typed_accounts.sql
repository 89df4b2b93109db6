-- $time and $flag stand for the expressions of those names in definitions.py.
SELECT * REPLACE (
    $time(signup_date) AS signup_date, $flag(is_trial) AS is_trial, $flag(churn_flag) AS churn_flag
)
FROM accounts
