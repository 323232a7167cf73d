SELECT line_no, symbol, msg_partition FROM ({{publish_job}}) WHERE error IS NULL
