SELECT symbol, date, close,
       if(count(*) OVER last_20 = 20, avg(close) OVER last_20, NULL) AS sma_20,
       if(count(*) OVER last_50 = 50, avg(close) OVER last_50, NULL) AS sma_50,
       if(count(*) OVER last_200 = 200, avg(close) OVER last_200, NULL) AS sma_200,
       sma_20 + 2 * stddev_pop(close) OVER last_20 AS upper_band,
       sma_20 - 2 * stddev_pop(close) OVER last_20 AS lower_band
FROM ({{clean_bars}})
WINDOW last_20 AS (PARTITION BY symbol ORDER BY date ROWS 19 PRECEDING),
       last_50 AS (PARTITION BY symbol ORDER BY date ROWS 49 PRECEDING),
       last_200 AS (PARTITION BY symbol ORDER BY date ROWS 199 PRECEDING)
