WITH events AS (
    SELECT kafka_timestamp, false AS rejected FROM price_messages
    UNION ALL
    SELECT kafka_timestamp, true FROM dead_letters
)
SELECT to_timestamp((floor(epoch(kafka_timestamp) / 900) - back) * 900) AS window_start,
       count(*) FILTER (NOT rejected) AS sent, count(*) FILTER (rejected) AS failed,
       failed / count(*) AS reject_rate, failed >= 5 AND 10 * failed > count(*) AS alert
FROM (SELECT *, unnest([0, 1, 2, 3]) AS back FROM events)
GROUP BY window_start
