SELECT symbol, date, open, high, low, close, volume, origin
FROM (
    SELECT *, 'stored' AS origin FROM ({{csv_history_scan}})
    UNION ALL BY NAME
    SELECT bars.*, fetched_at, 'fetched' AS origin
    FROM ({{quotes_flatten}}) AS bars JOIN quote_payloads USING (fetch_id)
)
WHERE symbol <> ''
QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY origin, fetched_at DESC, fetch_id DESC, line_no DESC) = 1
