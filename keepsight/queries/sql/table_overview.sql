SELECT table_name,
    count(*) FILTER (is_real) // count(DISTINCT column_name) AS row_count,
    count(DISTINCT column_name)::INTEGER AS column_count,
    count(*) FILTER (
        is_real AND (cell IS NULL OR cell = 'nan' AND regexp_matches(column_name, '_(amount|hours|minutes|score)$'))
    ) AS missing_cells
FROM raw_cells
GROUP BY table_name
