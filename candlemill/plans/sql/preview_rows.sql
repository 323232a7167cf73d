SELECT row_number() OVER (ORDER BY symbol, date)::INT AS position, symbol, date, open, high, low, close, volume
FROM ({{clean_bars}})
QUALIFY position <= 5
