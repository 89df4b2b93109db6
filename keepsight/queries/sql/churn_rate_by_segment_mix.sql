SELECT industry, country, referral_source, plan_tier,
    count(*) AS account_count,
    count(*) FILTER ($flag(churn_flag)) AS churned_count,
    churned_count / nullif(count(churn_flag), 0) AS churn_rate
FROM accounts
GROUP BY CUBE (industry, country, referral_source, plan_tier)
HAVING (industry IS NOT NULL OR grouping(industry) = 1)
    AND (country IS NOT NULL OR grouping(country) = 1)
    AND (referral_source IS NOT NULL OR grouping(referral_source) = 1)
    AND (plan_tier IS NOT NULL OR grouping(plan_tier) = 1)
