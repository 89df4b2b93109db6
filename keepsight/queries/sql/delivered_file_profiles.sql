SELECT file_path, table_name,
    count(cells) AS loaded_rows,
    (SELECT count(*) FROM csv_lines WHERE file_path = csv_files.file_path AND len(fields) > len(header))
        AS rejected_rows,
    coalesce(sum(len(cells) - list_count(cells)), 0)::BIGINT AS null_cells,
    coalesce(sum(list_sum(flags::INTEGER[])), 0)::BIGINT AS true_flags,
    max(list_max(times)) AS latest_time
FROM csv_files LEFT JOIN delivered_row_profiles USING (file_path)
WHERE table_name IS NOT NULL
GROUP BY file_path, table_name
