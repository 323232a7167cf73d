SELECT file_id, row_no, error FROM ({{publish_csv_files}}) WHERE starts_with(error, 'missing_field:')
