SELECT symbol, month, avg_volume FROM ({{monthly_metrics}})
