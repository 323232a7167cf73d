WITH fetched_values AS (
    SELECT bars.symbol, date, fetched_at, fetch_id,
           unnest(['open', 'high', 'low', 'close', 'volume']) AS field,
           unnest([open, high, low, close, volume]) AS new_value
    FROM ({{quotes_flatten}}) AS bars JOIN quote_payloads USING (fetch_id)
)
SELECT symbol, date, fetch_id, lag(fetch_id) OVER fetches AS previous_fetch_id,
       field, lag(new_value) OVER fetches AS old_value, new_value
FROM fetched_values
WINDOW fetches AS (PARTITION BY symbol, date, field ORDER BY fetched_at, fetch_id)
QUALIFY old_value <> new_value
