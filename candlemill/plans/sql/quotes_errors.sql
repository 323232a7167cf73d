SELECT fetch_id, symbol, fetched_at,
       CASE WHEN json_type(doc, '$.Note') = 'VARCHAR' THEN doc ->> '$.Note' ELSE 'Unknown error' END AS error
FROM ({{payload_documents}})
WHERE NOT has_series
