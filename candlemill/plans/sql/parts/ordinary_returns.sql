SELECT symbol, date, close / lag(close) OVER (PARTITION BY symbol ORDER BY date) - 1 AS move
FROM ({{clean_bars}})
QUALIFY abs(move) <= 0.4::DOUBLE
