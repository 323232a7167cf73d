WITH bronze_bars AS ({{bronze_job}})
SELECT symbol, date, open, high, low, close, volume, kafka_timestamp, daily_range, price_change FROM ({{clean_bars}})
