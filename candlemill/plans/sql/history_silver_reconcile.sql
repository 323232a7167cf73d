WITH recorded AS (
    SELECT * FROM ({{csv_history_scan}}) QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY line_no DESC) = 1
)
SELECT symbol, strftime(date, '%Y-%m') AS month, count(*) FILTER (kind = 'matched') AS matched,
       count(*) FILTER (kind = 'different') AS different, count(*) FILTER (kind = 'history') AS history_only,
       count(*) FILTER (kind = 'silver') AS silver_only
FROM (
    SELECT symbol, date,
           CASE WHEN b.close IS NULL THEN 'history' WHEN h.line_no IS NULL THEN 'silver'
                WHEN h.open = b.open AND h.high = b.high AND h.low = b.low AND h.close = b.close
                     AND TRY_CAST(trunc(h.volume) AS BIGINT) = b.volume THEN 'matched'
                ELSE 'different' END AS kind
    FROM recorded AS h FULL JOIN ({{clean_bars}}) AS b USING (symbol, date)
)
GROUP BY ALL
