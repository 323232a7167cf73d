SELECT symbol, count(*) AS days,
       if(max(market) > min(market), regr_slope(move, market), NULL) AS beta,
       if(max(market) > min(market), regr_intercept(move, market), NULL) AS alpha,
       if(max(market) > min(market) AND max(move) > min(move), corr(move, market) ^ 2, NULL) AS r_squared
FROM (SELECT *, avg(move) OVER (PARTITION BY date) AS market FROM ({{ordinary_returns}}))
GROUP BY symbol
HAVING count(*) >= 30
