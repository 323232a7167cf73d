WITH missing AS (SELECT line_no FROM ({{csv_history_scan}}) ANTI JOIN ({{clean_bars}}) USING (symbol, date))
SELECT * FROM ({{publish_job}}) SEMI JOIN missing USING (line_no)
