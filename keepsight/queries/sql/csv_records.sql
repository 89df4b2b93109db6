SELECT *, (delivered_at, file_path, position) AS delivery
FROM csv_lines
WHERE position > 1 AND len(fields) <= len(header)
