WITH moves AS (
    SELECT symbol, date, close, lag(close) OVER series AS previous, row_number() OVER series AS place,
           CASE WHEN close > previous THEN 'up' WHEN close < previous THEN 'down' ELSE 'flat' END AS direction
    FROM ({{clean_bars}})
    WINDOW series AS (PARTITION BY symbol ORDER BY date)
    QUALIFY place > 1
),
runs AS (SELECT *, place - row_number() OVER (PARTITION BY symbol, direction ORDER BY date) AS run FROM moves)
SELECT symbol, min(date) AS start_date, max(date) AS end_date, direction, count(*)::INT AS bars,
       arg_min(previous, date) AS from_close, arg_max(close, date) AS to_close
FROM runs
GROUP BY symbol, direction, run
HAVING count(*) >= 5
