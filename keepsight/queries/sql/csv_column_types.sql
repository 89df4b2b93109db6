WITH cells AS (
    SELECT file_path, field_no, header[field_no] AS column_name,
        position > 1 AND len(fields) <= len(header) AS is_data,
        CASE WHEN is_data THEN fields[field_no] END AS cell
    FROM (SELECT *, generate_subscripts(header, 1) AS field_no FROM csv_lines)
)
SELECT file_path, field_no::INTEGER AS field_no, column_name,
    CASE count(cell)
        WHEN 0 THEN 'empty'
        WHEN count($integer(cell)) THEN 'bigint'
        WHEN count($real(cell)) THEN 'double'
        WHEN count(*) FILTER (lower(cell) IN ('true', 'false')) THEN 'boolean'
        ELSE 'string'
    END AS inferred_type,
    count(cell) AS value_count,
    count(*) FILTER (is_data AND cell IS NULL) AS missing_count
FROM cells
GROUP BY file_path, field_no, column_name
