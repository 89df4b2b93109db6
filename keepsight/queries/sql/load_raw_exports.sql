SELECT table_name, count(*) AS file_count,
    sum(loaded_rows)::BIGINT AS loaded_rows,
    sum(rejected_rows)::BIGINT AS rejected_rows,
    sum(null_cells)::BIGINT AS null_cells,
    sum(true_flags)::BIGINT AS true_flags,
    max(latest_time) AS latest_time
FROM delivered_file_profiles
GROUP BY table_name
