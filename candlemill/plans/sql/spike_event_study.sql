WITH returns AS (SELECT symbol, date, move - avg(move) OVER (PARTITION BY date) AS excess FROM ({{ordinary_returns}})),
bars AS (
    SELECT symbol, date, excess, row_number() OVER (PARTITION BY symbol ORDER BY date) AS place
    FROM ({{clean_bars}}) LEFT JOIN returns USING (symbol, date)
),
spikes AS (SELECT symbol, place FROM bars SEMI JOIN ({{volume_spikes}}) USING (symbol, date))
SELECT (bars.place - spikes.place)::INT AS distance, count(*) AS events, count(excess) AS measured,
       avg(excess) AS mean_excess, stddev_samp(excess) / sqrt(count(excess)) AS standard_error,
       avg(abs(excess)) AS mean_absolute_excess
FROM spikes JOIN bars USING (symbol)
WHERE distance BETWEEN -5 AND 10
GROUP BY ALL
