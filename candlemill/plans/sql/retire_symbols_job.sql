WITH held AS (
    SELECT 'history' AS store, symbol FROM history_rows
    UNION ALL SELECT 'bronze', symbol FROM bronze_bars
    UNION ALL SELECT 'silver', symbol FROM ({{clean_bars}})
    UNION ALL SELECT 'gold', symbol FROM ({{gold_job}})
),
judged AS (
    SELECT store, coalesce(symbol, '') AS name,
           name != '' AND name NOT IN (SELECT symbol FROM watchlist) AND EXISTS (FROM watchlist) AS is_retired
    FROM held
)
SELECT store, name AS symbol, count(*) FILTER (NOT is_retired) AS rows_kept,
       count(*) FILTER (is_retired) AS rows_archived
FROM judged
GROUP BY store, name
