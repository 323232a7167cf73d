WITH messages AS (
    SELECT DISTINCT symbol, kafka_timestamp, msg_partition, msg_offset FROM bronze_bars WHERE symbol IS NOT NULL
)
SELECT symbol, count(*) AS messages, count(DISTINCT msg_partition)::INT AS partitions_used,
       first(msg_partition ORDER BY sent DESC, msg_partition) AS main_partition,
       count(*) FILTER (previous <> msg_partition) AS switches
FROM (
    SELECT *, count(*) OVER (PARTITION BY symbol, msg_partition) AS sent,
           lag(msg_partition) OVER (PARTITION BY symbol ORDER BY kafka_timestamp, msg_partition, msg_offset) AS previous
    FROM messages
)
GROUP BY symbol
