-- One row per record of every CSV file. The header is at position 1, and missing fields are null.
WITH split AS (
    SELECT *, regexp_extract_all(regexp_replace(file_text, '^\x{FEFF}', ''), '(?:"[^"]*"|[^"\r\n])+') AS records
    FROM csv_files
),
parsed AS (
    SELECT file_path, table_name, delivered_at, position, [
        CASE WHEN starts_with(field, '"') THEN replace(field[2:-2], '""', '"') ELSE field END
        FOR field IN regexp_extract_all(record || ',', '((?:"[^"]*"|[^",])*),', 1)
    ] AS texts
    FROM (SELECT * EXCLUDE (records), unnest(records) AS record, generate_subscripts(records, 1) AS position FROM split)
)
SELECT file_path, table_name, delivered_at, position,
    first(texts) OVER (PARTITION BY file_path ORDER BY position) AS header,
    [
        CASE WHEN text NOT IN (
            '', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>',
            '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
        ) THEN text END
        FOR text IN texts
    ] AS fields
FROM parsed
