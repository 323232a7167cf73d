SELECT ['symbol_year', 'symbol', 'year', 'all'][grouping(symbol, year) + 1] AS level, symbol, year, count(*) AS bars,
       {{six_metrics}}
FROM (SELECT *, year(date)::INT AS year FROM ({{clean_bars}}))
GROUP BY CUBE (symbol, year)
HAVING count(*) > 0
