SELECT *
FROM (
    SELECT *, 0 AS feed FROM ({{clean_bars}})
    UNION ALL BY NAME
    SELECT *, 1 AS feed FROM (WITH bronze_bars AS ({{bronze_job}}) {{clean_bars}})
)
QUALIFY row_number() OVER (
    PARTITION BY symbol, date ORDER BY kafka_timestamp DESC, msg_partition DESC, msg_offset DESC, feed DESC
) = 1
