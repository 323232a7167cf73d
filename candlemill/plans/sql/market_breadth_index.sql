SELECT *, sum(advancers - decliners) OVER (ORDER BY date)::BIGINT AS advance_line,
       100 * product(1 + mean_return) OVER (ORDER BY date) AS index_level
FROM (
    SELECT date, count(*) FILTER (move > 0) AS advancers, count(*) FILTER (move < 0) AS decliners,
           count(*) FILTER (move = 0) AS unchanged, avg(move) AS mean_return
    FROM ({{ordinary_returns}})
    GROUP BY date
)
