SELECT *, sum(estimated_rows) OVER (PARTITION BY landing_month)::BIGINT AS month_rows
FROM (
    SELECT strftime({{utc_day: kafka_timestamp}}, '%Y-%m') AS landing_month, symbol, count(*) AS estimated_rows
    FROM bronze_bars
    WHERE symbol IS NOT NULL
    GROUP BY ALL
)
QUALIFY 100 * estimated_rows >= month_rows
