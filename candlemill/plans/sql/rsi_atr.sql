WITH RECURSIVE
    moves AS MATERIALIZED (
        SELECT symbol, date, row_number() OVER series AS place, lag(close) OVER series AS previous,
               greatest(close - previous, 0) AS gain, greatest(previous - close, 0) AS loss,
               greatest(high - low, abs(high - previous), abs(low - previous)) AS true_range
        FROM ({{clean_bars}})
        WINDOW series AS (PARTITION BY symbol ORDER BY date)
    ),
    steps(symbol, place, gains, losses, atr) AS (
        SELECT symbol, max(place), avg(gain), avg(loss), avg(true_range)
        FROM moves WHERE place BETWEEN 2 AND 15 GROUP BY symbol HAVING count(*) = 14
        UNION ALL
        SELECT moves.symbol, moves.place,
               (13 * gains + gain) / 14, (13 * losses + loss) / 14, (13 * atr + true_range) / 14
        FROM steps JOIN moves ON moves.symbol = steps.symbol AND moves.place = steps.place + 1
    )
SELECT symbol, date, true_range, atr, if(gains + losses = 0, 50, 100 * gains / (gains + losses)) AS rsi
FROM steps JOIN moves USING (symbol, place)
