SELECT kafka_timestamp, msg_partition, msg_offset, message FROM ({{json_messages: price_messages}})
