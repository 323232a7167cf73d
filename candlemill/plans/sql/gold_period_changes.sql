WITH gold AS (SELECT *, (month || '-01')::DATE AS start FROM ({{gold_job}}))
SELECT g.symbol, g.month, g.avg_close,
       g.avg_close / nullif(m.avg_close, 0) - 1 AS close_mom,
       g.avg_close / nullif(y.avg_close, 0) - 1 AS close_yoy,
       g.avg_volume / nullif(m.avg_volume, 0) - 1 AS volume_mom,
       g.avg_volume / nullif(y.avg_volume, 0) - 1 AS volume_yoy
FROM gold AS g
LEFT JOIN gold AS m ON m.symbol = g.symbol AND m.start = g.start - INTERVAL 1 MONTH
LEFT JOIN gold AS y ON y.symbol = g.symbol AND y.start = g.start - INTERVAL 1 YEAR
