SELECT topic, coalesce(error, 'ok') AS outcome, count(*) AS line_count, count(DISTINCT file_id) AS file_count
FROM ({{publish_csv_files}})
GROUP BY ALL
