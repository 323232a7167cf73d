SELECT *, [open, high, low, close] AS prices, lag([open, high, low, close]) OVER arrival AS previous_prices,
       lag(volume) OVER arrival AS previous_volume
FROM (SELECT DISTINCT * FROM ({{valid_rows}}))
WINDOW arrival AS (PARTITION BY symbol, date ORDER BY kafka_timestamp, msg_partition, msg_offset)
