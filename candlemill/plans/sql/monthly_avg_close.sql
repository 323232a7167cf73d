SELECT symbol, month, avg_close FROM ({{monthly_metrics}})
