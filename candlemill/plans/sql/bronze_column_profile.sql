WITH cells AS (
    SELECT strftime({{utc_day: kafka_timestamp}}, '%Y-%m') AS landing_month,
           unnest(['date', 'symbol', 'open', 'high', 'low', 'close', 'volume', 'processed_at', 'source']) AS field,
           unnest([date, symbol, open::VARCHAR, high::VARCHAR, low::VARCHAR, close::VARCHAR, volume::VARCHAR,
                   processed_at, source]) AS cell,
           unnest([NULL, NULL, open, high, low, close, volume::DOUBLE, NULL, NULL]) AS number
    FROM bronze_bars
)
SELECT landing_month, field, count(*) AS row_count, count(*) - count(cell) AS null_count,
       count(*) FILTER (NOT isfinite(number)) AS non_finite,
       count(DISTINCT if(number = 0, '0', cell)) FILTER (coalesce(isfinite(number), true)) AS distinct_count,
       min(number) FILTER (isfinite(number)) AS min_value, max(number) FILTER (isfinite(number)) AS max_value
FROM cells
GROUP BY ALL
