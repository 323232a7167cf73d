WITH bars AS (SELECT * FROM ({{clean_bars}}) WHERE isodow(date) <= 5),
spans AS (SELECT symbol, min(date) AS first_day, max(date) AS last_day FROM bars GROUP BY symbol),
grid AS (SELECT symbol, date FROM spans JOIN (SELECT DISTINCT date FROM bars) ON date BETWEEN first_day AND last_day)
SELECT grid.symbol, grid.date, close, volume, bars.date AS source_date
FROM grid ASOF JOIN bars ON grid.symbol = bars.symbol AND grid.date >= bars.date
