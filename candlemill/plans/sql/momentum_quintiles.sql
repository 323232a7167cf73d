WITH closes AS (
    SELECT symbol, month, (month || '-01')::DATE AS start, arg_max(close, date) AS close
    FROM ({{clean_bars}})
    GROUP BY ALL
),
members AS (
    SELECT m.month, m.symbol, p.close / q.close - 1 AS signal, m.close / p.close - 1 AS outcome
    FROM closes AS m
    JOIN closes AS p ON p.symbol = m.symbol AND p.start = m.start - INTERVAL 1 MONTH
    JOIN closes AS q ON q.symbol = m.symbol AND q.start = m.start - INTERVAL 4 MONTH
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY month ORDER BY signal, symbol) AS place,
           count(*) OVER (PARTITION BY month) AS size
    FROM members
)
SELECT month, (5 * (place - 1) // size + 1)::INT AS quintile, count(*) AS symbols, avg(signal) AS mean_signal,
       avg(outcome) AS mean_outcome, median(outcome) AS median_outcome
FROM ranked
GROUP BY ALL
