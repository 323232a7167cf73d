WITH bronze_bars AS ({{bronze_job}})
SELECT l.msg_offset, l.symbol, l.date, l.kafka_timestamp AS rejected_at, min(m.kafka_timestamp) AS recovered_at
FROM ({{identified_letters}}) AS l
LEFT JOIN ({{valid_rows}}) AS m
    ON m.symbol = l.symbol AND m.date = l.date
   AND epoch_us(m.kafka_timestamp) - epoch_us(l.kafka_timestamp) BETWEEN 0 AND 72 * 3600000000
GROUP BY ALL
