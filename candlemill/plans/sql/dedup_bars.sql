SELECT symbol, date, kafka_timestamp, msg_partition, msg_offset, open, high, low, close, volume FROM ({{clean_bars}})
