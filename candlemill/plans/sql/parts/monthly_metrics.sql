SELECT symbol, month, count(*) AS bars, {{six_metrics}}
FROM ({{clean_bars}})
GROUP BY symbol, month
