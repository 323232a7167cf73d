WITH moves AS ({{ordinary_returns}}),
pairs AS (
    SELECT a.symbol, b.symbol AS peer, corr(a.move, b.move) AS correlation, count(*) AS shared_days
    FROM moves AS a JOIN moves AS b ON a.date = b.date AND a.symbol <> b.symbol
    GROUP BY a.symbol, b.symbol
    HAVING count(*) >= 60 AND max(a.move) > min(a.move) AND max(b.move) > min(b.move)
)
SELECT symbol, row_number() OVER (PARTITION BY symbol ORDER BY round(correlation, 9) DESC, peer)::INT AS position,
       peer, correlation, shared_days
FROM pairs
QUALIFY position <= 5
