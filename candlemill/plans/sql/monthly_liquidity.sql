SELECT *, turnover / sum(turnover) OVER (PARTITION BY month) AS market_share
FROM (
    SELECT symbol, month, count(*) AS bars, sum(close * volume) AS turnover,
           sum(close * volume) / sum(volume) AS weighted_close, median(volume::DOUBLE) AS median_volume
    FROM ({{clean_bars}})
    GROUP BY symbol, month
)
