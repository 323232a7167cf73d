SELECT *, {{cents: high - low}}::DOUBLE AS daily_range, {{cents: close - open}}::DOUBLE AS price_change,
       strftime(date, '%Y-%m') AS month
FROM ({{valid_rows}})
QUALIFY row_number() OVER (
    PARTITION BY symbol, date ORDER BY kafka_timestamp DESC, msg_partition DESC, msg_offset DESC
) = 1
