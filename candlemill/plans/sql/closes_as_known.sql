WITH known AS (
    SELECT DISTINCT symbol, {{utc_day: kafka_timestamp}} AS known_on,
           max(struct_pack(date, kafka_timestamp, msg_partition, msg_offset, close))
               OVER (PARTITION BY symbol ORDER BY known_on) AS newest
    FROM ({{valid_rows}})
)
SELECT known.symbol, known_on, newest.date, newest.close, bars.close AS final_close
FROM known JOIN ({{clean_bars}}) AS bars ON bars.symbol = known.symbol AND bars.date = newest.date
