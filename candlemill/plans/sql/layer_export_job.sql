WITH bars AS ({{merged_bars}}),
layers AS (
    SELECT 'silver' AS layer, month, symbol, close, volume FROM bars
    UNION ALL
    SELECT 'gold', month, symbol, avg_close, avg_volume FROM ({{daily_rerun_job}})
)
SELECT layer, month, count(*) AS row_count, count(DISTINCT symbol) AS symbols, sum(close) AS close_total,
       sum(volume)::DOUBLE AS volume_total
FROM layers
GROUP BY ALL
