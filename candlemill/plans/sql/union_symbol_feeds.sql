SELECT * EXCLUDE (fetch_id) FROM ({{quotes_flatten}})
