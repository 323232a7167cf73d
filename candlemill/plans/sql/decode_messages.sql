SELECT msg_partition, msg_offset, * EXCLUDE (kafka_timestamp, msg_partition, msg_offset) FROM ({{bronze_job}})
