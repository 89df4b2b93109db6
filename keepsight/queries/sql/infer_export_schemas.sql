SELECT types.*
FROM csv_column_types types JOIN csv_files USING (file_path)
WHERE table_name IS NOT NULL
