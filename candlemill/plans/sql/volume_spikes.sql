SELECT symbol, date, volume, median(volume::DOUBLE) OVER earlier AS usual_volume, volume / usual_volume AS ratio
FROM ({{clean_bars}})
WINDOW earlier AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER earlier = 20 AND volume > 3 * usual_volume
