SELECT symbol, min(date) AS gap_start, max(date) AS gap_end, count(*)::INT AS missing_days
FROM ({{market_grid}})
WHERE source_date < date
GROUP BY symbol, source_date
