SELECT file_path, record_no::INTEGER AS record_no, field_no::INTEGER AS field_no,
    header[field_no] AS column_name, fields[field_no] AS field_text
FROM (
    SELECT *, generate_subscripts(header, 1) AS field_no
    FROM (SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY position) AS record_no FROM csv_records)
)
WHERE record_no <= 5
