SELECT line_no::VARCHAR AS line_no, nullif(COLUMNS(* EXCLUDE (line_no)), '') FROM history_rows
