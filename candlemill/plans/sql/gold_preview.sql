SELECT row_number() OVER (ORDER BY symbol, month)::INT AS position, * FROM ({{gold_job}}) QUALIFY position <= 10
