WITH pauses AS (
    SELECT msg_partition, kafka_timestamp,
           epoch_us(kafka_timestamp)
               - epoch_us(lag(kafka_timestamp) OVER (PARTITION BY msg_partition ORDER BY kafka_timestamp)) AS pause
    FROM price_messages
),
runs AS (
    SELECT *, count(*) FILTER (pause > 1800000000) OVER (PARTITION BY msg_partition ORDER BY kafka_timestamp) AS run
    FROM pauses
)
SELECT msg_partition, min(kafka_timestamp) AS first_message, max(kafka_timestamp) AS last_message, count(*) AS messages
FROM runs
GROUP BY msg_partition, run
