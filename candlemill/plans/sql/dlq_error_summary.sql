SELECT {{utc_day: kafka_timestamp}} AS day,
       CASE WHEN error IS NULL THEN 'unknown' WHEN has_field THEN split_part(error, ':', 1)
            WHEN error = 'bad_symbol' THEN error ELSE 'other' END AS reason,
       if(has_field, substr(error, instr(error, ':') + 1), '') AS field,
       count(*) AS letters, count(DISTINCT symbol) AS symbols, min(msg_offset) AS first_offset
FROM (
    SELECT *, starts_with(error, 'bad_number:') OR starts_with(error, 'missing_field:') AS has_field
    FROM ({{stream_dlq_monitor}}) JOIN dead_letters USING (msg_offset)
)
GROUP BY ALL
