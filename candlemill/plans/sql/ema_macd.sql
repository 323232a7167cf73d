WITH RECURSIVE
    bars AS MATERIALIZED (
        SELECT symbol, date, close, row_number() OVER (PARTITION BY symbol ORDER BY date) AS place FROM ({{clean_bars}})
    ),
    steps(symbol, date, place, ema_12, ema_26, signal) AS (
        SELECT symbol, date, place, close, close, 0::DOUBLE FROM bars WHERE place = 1
        UNION ALL
        SELECT bars.symbol, bars.date, bars.place, ema_12 + 2 / 13 * (close - ema_12) AS fast,
               ema_26 + 2 / 27 * (close - ema_26) AS slow, signal + 2 / 10 * (fast - slow - signal)
        FROM steps JOIN bars ON bars.symbol = steps.symbol AND bars.place = steps.place + 1
    )
SELECT symbol, date, ema_12, ema_26, ema_12 - ema_26 AS macd, signal AS macd_signal FROM steps
