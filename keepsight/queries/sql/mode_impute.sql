SELECT * FROM imputed_categories
PIVOT (any_value(category) FOR source_column IN (industry, country, referral_source, plan_tier))
