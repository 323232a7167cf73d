WITH signals AS (
    SELECT symbol, date, close,
           50 * sum(price) OVER (series ROWS 19 PRECEDING) > 20 * sum(price) OVER (series ROWS 49 PRECEDING) AS rising
    FROM (SELECT *, {{millionths: close}} AS price FROM ({{clean_bars}}))
    WINDOW series AS (PARTITION BY symbol ORDER BY date)
    QUALIFY row_number() OVER series >= 50
),
positions AS (
    SELECT symbol, close / lag(close) OVER series - 1 AS move, if(abs(move) <= 0.4::DOUBLE, 1 + move, 1) AS growth,
           lag(rising) OVER series AS held, held <> lag(rising, 2, false) OVER series AS traded
    FROM signals
    WINDOW series AS (PARTITION BY symbol ORDER BY date)
    QUALIFY held IS NOT NULL
)
SELECT symbol, count(*) AS days, count(*) FILTER (held) AS days_held, count(*) FILTER (traded) AS trades,
       product(if(held, growth, 1)) * pow(0.999, trades) - 1 AS strategy_return, product(growth) - 1 AS hold_return
FROM positions
GROUP BY symbol
