((2 * (sum({{millionths: close}}) * 1000000)::HUGEINT + 10000 * count(*)) // (20000 * count(*)))::DOUBLE / 100
    AS avg_close,
{{cents: max(high)}}::DOUBLE AS max_high,
{{cents: min(low)}}::DOUBLE AS min_low,
{{rounded_mean: volume}}::BIGINT AS avg_volume,
sum({{cents: price_change}})::DOUBLE AS net_price_change,
{{rounded_mean: round(daily_range * 100)::HUGEINT}}::DOUBLE / 100 AS avg_daily_range
