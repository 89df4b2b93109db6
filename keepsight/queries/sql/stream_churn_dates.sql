SELECT * EXCLUDE (churn_flag) FROM churn_dates WHERE churn_date IS NOT NULL
