WITH staged AS (
    SELECT *, close / lag(close) OVER (PARTITION BY symbol ORDER BY date) - 1 AS move FROM ({{merged_bars}})
),
changed AS (SELECT symbol, date FROM ({{silver_incremental_merge}}) WHERE action IN ('insert', 'update')),
verdicts AS (
    SELECT symbol, month, count(*) AS changes,
           count(*) FILTER (low <= 0 OR open NOT BETWEEN low AND high OR close NOT BETWEEN low AND high) AS impossible,
           count(*) FILTER (abs(move) > 0.4::DOUBLE) AS jumps,
           if(impossible + jumps > 0, 'held', 'released') AS status
    FROM staged SEMI JOIN changed USING (symbol, date)
    GROUP BY symbol, month
),
outcomes AS (
    SELECT symbol, month, status, count(*) AS bars, {{six_metrics}}
    FROM (
        SELECT *, 'released' AS status FROM staged
        UNION ALL BY NAME
        SELECT *, 'held' AS status FROM ({{clean_bars}})
    )
    GROUP BY symbol, month, status
)
SELECT verdicts.*, coalesce(bars, 0) AS bars, avg_close
FROM verdicts LEFT JOIN outcomes USING (symbol, month, status)
