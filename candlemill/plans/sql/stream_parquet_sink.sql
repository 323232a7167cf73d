SELECT kafka_timestamp, msg_partition, msg_offset, octet_length(msg_value)::INT AS raw_bytes, md5(msg_value) AS raw_md5
FROM price_messages
