SELECT symbol, date, stddev_samp(move) OVER last_21 * sqrt(252) AS volatility,
       avg((high - low) / close) OVER last_21 AS relative_range
FROM (SELECT *, ln(close / lag(close) OVER (PARTITION BY symbol ORDER BY date)) AS move FROM ({{clean_bars}}))
WINDOW last_21 AS (PARTITION BY symbol ORDER BY date ROWS 20 PRECEDING)
QUALIFY count(move) OVER last_21 = 21
