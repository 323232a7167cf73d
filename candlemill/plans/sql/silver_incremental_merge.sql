WITH stored AS ({{clean_bars}}),
arrived AS (WITH bronze_bars AS ({{bronze_job}}) {{clean_bars}}),
paired AS (
    SELECT n.symbol, n.date, n, o, o.close AS old_close,
           CASE WHEN o.symbol IS NULL THEN 'insert'
                WHEN (o.kafka_timestamp, o.msg_partition, o.msg_offset)
                   > (n.kafka_timestamp, n.msg_partition, n.msg_offset) THEN 'stale'
                WHEN (o.open, o.high, o.low, o.close, o.volume)
                   = (n.open, n.high, n.low, n.close, n.volume) THEN 'same'
                ELSE 'update' END AS action
    FROM arrived AS n LEFT JOIN stored AS o ON n.symbol = o.symbol AND n.date = o.date
)
SELECT symbol, date, action, old_close, kept.open, kept.high, kept.low, kept.close, kept.volume
FROM (SELECT *, if(action = 'stale', o, n) AS kept FROM paired)
