SELECT to_timestamp(floor(epoch(m.kafka_timestamp) / 600) * 600) AS window_start, msg_partition, count(*) AS messages,
       sum(coalesce(octet_length(msg_value), 0))::BIGINT AS value_bytes, count(*) - count(symbol) AS without_symbol
FROM price_messages AS m JOIN ({{bronze_job}}) USING (msg_partition, msg_offset)
GROUP BY ALL
