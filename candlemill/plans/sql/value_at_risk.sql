SELECT symbol, year, days, -max(move) AS var_95, -avg(move) AS shortfall_95
FROM (
    SELECT symbol, year(date)::INT AS year, move, count(*) OVER (PARTITION BY symbol, year(date)) AS days
    FROM ({{ordinary_returns}})
    QUALIFY days >= 40 AND row_number() OVER (PARTITION BY symbol, year(date) ORDER BY move) <= ceil(days / 20)
)
GROUP BY ALL
