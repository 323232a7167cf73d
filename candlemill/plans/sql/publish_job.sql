SELECT line_no, if(error IS NULL, 'stock_prices', 'stocks_dlq') AS topic,
       if(error IS NULL, {{symbol_partition}}, 0) AS msg_partition,
       error, symbol, date, open, high, low, close, volume, if(error IS NULL, 'csv_file', NULL) AS source
FROM ({{validated_history}})
