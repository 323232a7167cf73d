SELECT date, symbol, open, high, low, close, volume, processed_at, kafka_timestamp, daily_range, price_change
FROM ({{clean_bars}})
