WITH earlier AS ({{gold_job}}),
changed AS (SELECT * FROM ({{daily_rerun_job}}) EXCEPT SELECT * FROM earlier)
SELECT symbol, month, if(earlier.avg_close IS NULL, 'insert', 'update') AS action, earlier.avg_close AS old_avg_close,
       changed.* EXCLUDE (symbol, month)
FROM changed LEFT JOIN earlier USING (symbol, month)
