SELECT symbol, month, sum(closed - opened)::DOUBLE AS intraday_change, sum(gap)::DOUBLE AS overnight_change,
       sum(closed - opened + gap)::DOUBLE AS total_change, arg_max(close, date) AS last_close
FROM (
    SELECT *, coalesce(opened - lag(closed) OVER (PARTITION BY symbol ORDER BY date), 0) AS gap
    FROM (SELECT *, {{millionths: open}} AS opened, {{millionths: close}} AS closed FROM ({{clean_bars}}))
)
GROUP BY symbol, month
