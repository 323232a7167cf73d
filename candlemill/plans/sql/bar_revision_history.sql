WITH numbered AS (
    SELECT *, sum((previous_prices IS DISTINCT FROM prices OR previous_volume IS DISTINCT FROM volume)::INT)
                  OVER (PARTITION BY symbol, date ORDER BY kafka_timestamp, msg_partition, msg_offset)::INT AS version
    FROM ({{publications}})
),
versions AS (
    SELECT symbol, date, version, open, high, low, close, volume,
           count(*) AS messages, min(kafka_timestamp) AS valid_from
    FROM numbered
    GROUP BY ALL
)
SELECT *, lead(valid_from) OVER (PARTITION BY symbol, date ORDER BY version) AS valid_to FROM versions
