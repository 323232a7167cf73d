SELECT month, side,
       row_number() OVER (
           PARTITION BY month, side ORDER BY if(side = 'best', -1, 1) * relative_change, symbol
       )::INT AS position,
       symbol, net_price_change, relative_change
FROM (
    SELECT *, net_price_change / avg_close AS relative_change, unnest(['best', 'worst']) AS side
    FROM ({{gold_job}})
    WHERE avg_close > 0
)
QUALIFY position <= 10
