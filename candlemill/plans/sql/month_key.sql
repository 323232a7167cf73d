SELECT symbol, date, month FROM ({{clean_bars}})
