SELECT account_id, feature, source_column, level_index, (category = level)::INTEGER AS indicator
FROM imputed_categories JOIN category_levels USING (source_column)
