SELECT *
FROM (
    SELECT msg_offset, kafka_timestamp, doc ->> '$.symbol' AS symbol, doc ->> '$.error' AS error,
           {{readable_date: doc ->> '$.date'}} AS date
    FROM ({{json_messages: dead_letters}})
)
WHERE symbol <> '' AND date IS NOT NULL
