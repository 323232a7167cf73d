WITH letters AS (
    SELECT msg_offset, doc,
           'missing_field:' || list_filter(
               ['symbol', 'open', 'high', 'low', 'close', 'volume'],
               lambda name: NOT list_contains(json_keys(doc), name)
           )[1] AS fault,
           doc ->> '$.symbol' AS symbol, doc ->> '$.date' AS date, doc ->> '$.open' AS open, doc ->> '$.high' AS high,
           doc ->> '$.low' AS low, doc ->> '$.close' AS close, doc ->> '$.volume' AS volume
    FROM ({{json_messages: dead_letters}})
)
SELECT msg_offset,
       CASE WHEN doc IS NULL THEN 'unreadable' WHEN error IS NULL THEN 'replayed' ELSE 'rejected' END AS outcome,
       if(doc IS NULL, NULL, error) AS error, symbol, date, close, volume
FROM ({{validated: letters}})
