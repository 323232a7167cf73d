SELECT doc ->> '$.date' AS date, doc ->> '$.symbol' AS symbol,
       {{json_double: open}} AS open, {{json_double: high}} AS high, {{json_double: low}} AS low,
       {{json_double: close}} AS close,
       CASE WHEN json_type(doc, '$.volume') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(doc ->> '$.volume' AS BIGINT) END AS volume,
       doc ->> '$.processed_at' AS processed_at, doc ->> '$.source' AS source,
       kafka_timestamp, msg_partition, msg_offset
FROM ({{json_messages: price_messages}})
