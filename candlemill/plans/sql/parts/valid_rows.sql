SELECT *
FROM (SELECT * REPLACE ({{readable_date: date}} AS date) FROM bronze_bars)
WHERE date IS NOT NULL AND symbol IS NOT NULL AND processed_at IS NOT NULL AND source IS NOT NULL
  AND abs(open) < 1e11 AND abs(high) < 1e11 AND abs(low) < 1e11 AND abs(close) < 1e11
  AND close > 0 AND volume > 0
