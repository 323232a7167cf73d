SELECT *, first(symbol) OVER alike AS usual_symbol, first(bars) OVER alike AS usual_bars
FROM (
    SELECT symbol, count(*) AS bars, min(date) AS first_date, max(date) AS last_date
    FROM ({{clean_bars}})
    GROUP BY symbol
)
WINDOW alike AS (PARTITION BY upper(trim(symbol, ' ')) ORDER BY bars DESC, symbol)
QUALIFY symbol <> usual_symbol
