WITH sides AS (
    SELECT symbol, date, close,
           sign(5 * sum({{millionths: close}}) OVER last_20 - 2 * sum({{millionths: close}}) OVER last_50) AS side
    FROM ({{clean_bars}})
    WINDOW last_20 AS (PARTITION BY symbol ORDER BY date ROWS 19 PRECEDING),
           last_50 AS (PARTITION BY symbol ORDER BY date ROWS 49 PRECEDING)
    QUALIFY count(*) OVER last_50 = 50 AND side <> 0
),
crossings AS (SELECT * FROM sides QUALIFY side <> lag(side) OVER (PARTITION BY symbol ORDER BY date))
SELECT symbol, date, if(side > 0, 'above', 'below') AS side, close,
       lead(date) OVER series AS next_date, lead(close) OVER series / close - 1 AS return_to_next
FROM crossings
WINDOW series AS (PARTITION BY symbol ORDER BY date)
