WITH bronze_bars AS ({{bronze_job}})
SELECT symbol, date, close, volume, lag(date) OVER series AS previous_date, lag(close) OVER series AS previous_close,
       close / previous_close - 1 AS day_return
FROM ({{clean_bars}})
WINDOW series AS (PARTITION BY symbol ORDER BY date)
QUALIFY lead(date) OVER series IS NULL
