WITH cells AS (
    SELECT file_path, record_no, field_no::INTEGER AS field_no, fields[field_no] AS cell
    FROM (
        SELECT *, generate_subscripts(header, 1) AS field_no
        FROM (SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY position) AS record_no FROM csv_records)
    )
)
SELECT file_path, record_no, field_no, column_name, inferred_type,
    CASE inferred_type WHEN 'bigint' THEN $integer(cell) END AS bigint_value,
    CASE inferred_type WHEN 'double' THEN $real(cell) END AS double_value,
    CASE inferred_type WHEN 'boolean' THEN lower(cell) = 'true' END AS boolean_value,
    CASE inferred_type WHEN 'string' THEN cell END AS string_value
FROM cells JOIN csv_column_types USING (file_path, field_no)
