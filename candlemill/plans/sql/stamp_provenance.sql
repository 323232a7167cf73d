SELECT msg_offset AS line_no, symbol, date, processed_at, source FROM ({{topic_sink}})
