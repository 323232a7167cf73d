SELECT file_id, file_name, count(row_no) AS total, count(row_no) - count(error) AS sent, count(error) AS failed,
       'stock_prices' AS topic
FROM csv_files LEFT JOIN ({{publish_csv_files}}) USING (file_id)
GROUP BY file_id, file_name
