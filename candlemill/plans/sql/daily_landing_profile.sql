SELECT landing_day, count(*) FILTER (previous_volume IS NULL) AS new_bars,
       count(*) FILTER (previous_prices = prices AND previous_volume = volume) AS repeats,
       count(*) FILTER (previous_prices <> prices OR previous_volume <> volume) AS corrections,
       count(*) FILTER (previous_volume IS NULL AND landing_day - date > 1) AS late_bars,
       (max(landing_day - date) FILTER (previous_volume IS NULL))::INT AS max_lag_days
FROM (SELECT *, {{utc_day: kafka_timestamp}} AS landing_day FROM ({{publications}}))
GROUP BY landing_day
