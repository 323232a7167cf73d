WITH newest AS (
    SELECT symbol, max(date) AS last_date, arg_max(close, date) AS last_close,
           (max(max(date)) OVER () - max(date))::INT AS days_behind
    FROM ({{clean_bars}})
    GROUP BY symbol
)
SELECT *, CASE WHEN last_date IS NULL THEN 'absent' WHEN days_behind > 5 THEN 'stale' ELSE 'fresh' END AS status
FROM (SELECT DISTINCT symbol FROM watchlist) LEFT JOIN newest USING (symbol)
