SELECT date, symbol, open, high, low, close, volume, processed_at, kafka_timestamp, daily_range, price_change,
       TIMESTAMPTZ '2025-01-01 00:00:00+00' AS ingested_at, msg_partition, msg_offset
FROM ({{clean_bars}})
