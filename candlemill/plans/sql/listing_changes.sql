WITH months AS (SELECT DISTINCT symbol, date_trunc('month', date)::DATE AS start FROM ({{clean_bars}})),
neighbors AS (
    SELECT start, lag(start) OVER series AS before, lead(start) OVER series AS after, max(start) OVER () AS last_month
    FROM months
    WINDOW series AS (PARTITION BY symbol ORDER BY start)
)
SELECT strftime(start, '%Y-%m') AS month, count(*) AS symbols, count(*) FILTER (before IS NULL) AS listed,
       count(*) FILTER (before < start - INTERVAL 1 MONTH) AS resumed,
       count(*) FILTER (after > start + INTERVAL 1 MONTH) AS halted,
       count(*) FILTER (after IS NULL AND start < last_month) AS delisted
FROM neighbors
GROUP BY ALL
