SELECT symbol, month, max_high FROM ({{monthly_metrics}})
