SELECT msg_partition, line_no AS msg_offset, symbol, date, open, high, low, close, volume,
       '2025-01-01T00:00:00.000000+00:00' AS processed_at, source
FROM ({{publish_job}})
WHERE error IS NULL
