SELECT symbol, date, price_change FROM ({{clean_bars}})
