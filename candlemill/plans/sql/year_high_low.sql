SELECT symbol, date, max(high) OVER whole AS high_52w, min(low) OVER whole AS low_52w,
       coalesce(high > max(high) OVER earlier, false) AS new_high,
       coalesce(low < min(low) OVER earlier, false) AS new_low
FROM ({{clean_bars}})
WINDOW whole AS (PARTITION BY symbol ORDER BY date RANGE INTERVAL 364 DAYS PRECEDING),
       earlier AS (
           PARTITION BY symbol ORDER BY date RANGE BETWEEN INTERVAL 364 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
       )
