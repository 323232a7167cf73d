SELECT * FROM ({{quotes_flatten}}) ORDER BY symbol, fetch_id, date
