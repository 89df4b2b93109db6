SELECT (row_number() OVER (ORDER BY block, place, level_index) - 1)::INTEGER AS feature_index,
    feature, coalesce(source_column, feature) AS source_column,
    ['numeric', 'categorical', 'boolean'][block] AS column_role, fill_number, fill_text, mean, scale
FROM (
    SELECT 1 AS block, * FROM numeric_inputs
    UNION ALL BY NAME
    SELECT 2 AS block, list_position(['industry', 'country', 'referral_source', 'plan_tier'], source_column) AS place, *
    FROM category_levels
    UNION ALL BY NAME
    SELECT DISTINCT 3 AS block, place, feature FROM feature_values WHERE is_flag
)
