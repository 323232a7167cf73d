SELECT symbol, month, bars FROM ({{monthly_metrics}})
