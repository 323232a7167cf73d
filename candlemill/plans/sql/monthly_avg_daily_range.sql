SELECT symbol, month, avg_daily_range FROM ({{monthly_metrics}})
