WITH neighbors AS (
    SELECT *, lag(msg_offset) OVER log AS offset_before, lag(kafka_timestamp) OVER log AS time_before
    FROM bronze_bars
    WINDOW log AS (PARTITION BY msg_partition ORDER BY msg_offset)
    QUALIFY msg_offset::HUGEINT - offset_before > 1
)
SELECT msg_partition, offset_before + 1 AS first_missing, msg_offset - 1 AS last_missing,
       last_missing - offset_before AS missing, time_before, kafka_timestamp AS time_after
FROM neighbors
