SELECT 'history' AS layer, count(*) AS row_count FROM history_rows
UNION ALL SELECT 'topic', count(*) FROM price_messages
UNION ALL SELECT 'dead_letters', count(*) FROM dead_letters
UNION ALL SELECT 'bronze', count(*) FROM bronze_bars
UNION ALL SELECT 'valid', count(*) FROM ({{valid_rows}})
UNION ALL SELECT 'silver', count(*) FROM ({{clean_bars}})
UNION ALL SELECT 'gold', count(*) FROM ({{gold_job}})
