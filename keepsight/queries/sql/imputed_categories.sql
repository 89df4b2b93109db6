SELECT account_id, source_column, CASE WHEN fill_text IS NOT NULL THEN coalesce(category, fill_text) END AS category
FROM accounts UNPIVOT INCLUDE NULLS (category FOR source_column IN (industry, country, referral_source, plan_tier))
LEFT JOIN (SELECT DISTINCT source_column, fill_text FROM category_levels) USING (source_column)
