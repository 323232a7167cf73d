WITH fetches AS (
    SELECT *, bool_or(has_series) OVER (PARTITION BY symbol ORDER BY fetched_at DESC, fetch_id DESC) AS made_good
    FROM ({{payload_documents}})
),
symbols AS (SELECT symbol FROM watchlist UNION SELECT symbol FROM quote_payloads)
SELECT symbol, symbol IN (SELECT symbol FROM watchlist) AS listed, count(fetch_id) AS attempts,
       count(*) FILTER (NOT has_series) AS failures, max(fetched_at) FILTER (has_series) AS last_success,
       count(*) FILTER (NOT made_good) AS failures_since
FROM symbols LEFT JOIN fetches USING (symbol)
GROUP BY symbol
