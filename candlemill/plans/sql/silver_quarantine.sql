SELECT msg_partition, msg_offset, symbol, date,
       CASE WHEN date IS NULL OR symbol IS NULL OR volume IS NULL OR processed_at IS NULL OR source IS NULL
                 OR coalesce(isnan(abs(open) + abs(high) + abs(low) + abs(close)), true) THEN 'incomplete'
            WHEN {{readable_date: date}} IS NULL THEN 'bad_date'
            WHEN greatest(abs(open), abs(high), abs(low), abs(close)) >= 1e11 THEN 'out_of_range'
            WHEN close <= 0 OR volume <= 0 THEN 'non_positive'
            ELSE 'superseded' END AS reason,
       count(*) AS copies
FROM bronze_bars ANTI JOIN ({{clean_bars}}) USING (msg_partition, msg_offset)
GROUP BY ALL
