SELECT symbol, date, close, if(source_date < date, 0, volume) AS volume, source_date, source_date < date AS filled
FROM ({{market_grid}})
