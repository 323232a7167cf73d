WITH landed AS (SELECT msg_partition, max(msg_offset) AS landed_offset FROM bronze_bars GROUP BY ALL)
SELECT msg_partition, landed_offset, max(msg_offset) AS newest_offset, count(*) FILTER (waits) AS waiting,
       coalesce(sum(octet_length(msg_value)) FILTER (waits), 0)::BIGINT AS waiting_bytes,
       min(kafka_timestamp) FILTER (waits) AS waiting_since
FROM (
    SELECT *, coalesce(msg_offset > landed_offset, true) AS waits
    FROM price_messages LEFT JOIN landed USING (msg_partition)
)
GROUP BY ALL
