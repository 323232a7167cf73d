SELECT * RENAME (line_no AS msg_offset) FROM ({{dlq_enrich}})
