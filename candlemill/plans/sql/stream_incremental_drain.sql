SELECT msg_partition, count(*) AS messages, max(msg_offset) AS last_offset FROM price_messages GROUP BY msg_partition
