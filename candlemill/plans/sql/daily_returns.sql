SELECT symbol, date, (date - lag(date) OVER series)::INT AS gap_days,
       close / lag(close) OVER series - 1 AS simple_return, ln(close / lag(close) OVER series) AS log_return,
       open / lag(close) OVER series - 1 AS overnight_return, close / first(close) OVER series - 1 AS cumulative_return
FROM ({{clean_bars}})
WINDOW series AS (PARTITION BY symbol ORDER BY date)
