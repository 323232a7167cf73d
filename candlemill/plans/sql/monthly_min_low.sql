SELECT symbol, month, min_low FROM ({{monthly_metrics}})
