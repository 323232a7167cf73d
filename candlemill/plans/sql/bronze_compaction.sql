SELECT strftime({{utc_day: kafka_timestamp}}, '%Y-%m') AS landing_month, count(*) AS rows_before,
       count(DISTINCT (msg_partition, msg_offset)) AS rows_after,
       min(kafka_timestamp) AS first_landed, max(kafka_timestamp) AS last_landed
FROM bronze_bars
GROUP BY ALL
