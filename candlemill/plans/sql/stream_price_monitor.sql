SELECT msg_partition, msg_offset, symbol, close, volume FROM ({{bronze_job}})
