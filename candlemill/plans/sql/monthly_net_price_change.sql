SELECT symbol, month, net_price_change FROM ({{monthly_metrics}})
