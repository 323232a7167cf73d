SELECT symbol, grain, date_trunc(grain, date)::DATE AS period_start, arg_min(open, date) AS open, max(high) AS high,
       min(low) AS low, arg_max(close, date) AS close, sum(volume)::DOUBLE AS volume, count(*) AS bars
FROM (SELECT *, unnest(['week', 'month', 'quarter', 'year']) AS grain FROM ({{clean_bars}}))
GROUP BY ALL
