SELECT feature,
    count(amount) FILTER (NOT churn_flag) AS retained_count,
    avg(amount) FILTER (NOT churn_flag) AS retained_mean,
    count(amount) FILTER (churn_flag) AS churned_count,
    avg(amount) FILTER (churn_flag) AS churned_mean
FROM feature_values
GROUP BY feature
