SELECT * EXCLUDE (source_file, file_row) FROM staged
