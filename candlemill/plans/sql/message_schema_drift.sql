WITH messages AS ({{json_messages: price_messages}}),
members AS (
    SELECT kafka_timestamp, entry.key AS member,
           CASE entry.type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer'
                           WHEN 'DOUBLE' THEN 'float' ELSE lower(entry.type) END AS json_type
    FROM messages, json_each(doc) AS entry
    QUALIFY row_number() OVER (PARTITION BY msg_partition, msg_offset, entry.key ORDER BY entry.id DESC) = 1
    UNION ALL
    SELECT kafka_timestamp, '', 'malformed' FROM messages WHERE doc IS NULL
)
SELECT member, json_type, count(*) AS messages, min(kafka_timestamp) AS first_seen, max(kafka_timestamp) AS last_seen,
       member IN ('date', 'symbol', 'open', 'high', 'low', 'close', 'volume', 'processed_at', 'source') AS declared
FROM members
GROUP BY member, json_type
