SELECT source_column, level, source_column || '_' || level AS feature,
    (row_number() OVER (PARTITION BY source_column ORDER BY level) - 1)::INTEGER AS level_index,
    first(level) OVER (PARTITION BY source_column ORDER BY count(*) DESC, level) AS fill_text
FROM fitting_accounts UNPIVOT (level FOR source_column IN (industry, country, referral_source, plan_tier))
GROUP BY source_column, level
