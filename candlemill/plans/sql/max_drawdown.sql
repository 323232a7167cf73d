WITH falls AS (
    SELECT symbol, date, close, max(close) OVER (PARTITION BY symbol ORDER BY date) AS peak, 1 - close / peak AS fall
    FROM ({{clean_bars}})
),
troughs AS (SELECT * FROM falls QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY fall DESC, date) = 1)
SELECT symbol, t.fall AS max_drawdown,
       max(b.date) FILTER (t.fall > 0 AND b.date < t.date AND b.close = t.peak) AS peak_date,
       if(t.fall > 0, t.date, NULL) AS trough_date,
       min(b.date) FILTER (t.fall > 0 AND b.date > t.date AND b.close >= t.peak) AS recovery_date
FROM troughs AS t JOIN falls AS b USING (symbol)
GROUP BY symbol, t.fall, t.date
