WITH entries AS (
    SELECT line_id,
        upper(regexp_extract(line_text, '[^\s\v\x{85}\pZ]+')) AS expected_hash,
        nullif(regexp_replace(line_text, '^[\s\v\x{85}\pZ]*[^\s\v\x{85}\pZ]+[\s\v\x{85}\pZ]*', ''), '') AS file_path
    FROM checksum_lines
    WHERE $strip(line_text) <> '' AND NOT starts_with(line_text, '#')
)
SELECT line_id, file_path, expected_hash, upper(sha256(file_text)) AS actual_hash,
    CASE WHEN file_text IS NULL THEN 'MISSING' WHEN actual_hash = expected_hash THEN 'OK' ELSE 'MISMATCH' END AS status
FROM entries LEFT JOIN export_files USING (file_path)
