SELECT * EXCLUDE (line_no), 0 AS generation FROM ({{csv_history_scan}})
UNION ALL
SELECT *, 1 FROM ({{union_symbol_feeds}})
