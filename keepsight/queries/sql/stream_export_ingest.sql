SELECT file_path, table_name, loaded_rows, rejected_rows, null_cells FROM delivered_file_profiles
