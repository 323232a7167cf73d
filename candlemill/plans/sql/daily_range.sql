SELECT symbol, date, daily_range FROM ({{clean_bars}})
