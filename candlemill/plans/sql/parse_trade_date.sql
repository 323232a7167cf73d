SELECT *
FROM (SELECT msg_partition, msg_offset, date AS date_text, {{readable_date: date}} AS date FROM bronze_bars)
WHERE date IS NOT NULL
