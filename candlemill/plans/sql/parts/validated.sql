SELECT * EXCLUDE (open, high, low, close, volume, o, h, l, c, v)
         REPLACE (nullif(symbol, '') AS symbol, nullif(date, '') AS date),
       if(error IS NULL, o, NULL) AS open, if(error IS NULL, h, NULL) AS high, if(error IS NULL, l, NULL) AS low,
       if(error IS NULL, c, NULL) AS close, if(error IS NULL, v, NULL) AS volume
FROM (
    SELECT *, CASE WHEN fault IS NOT NULL THEN fault
                   WHEN coalesce(symbol, '') = '' THEN 'bad_symbol'
                   WHEN open <> '' AND o IS NULL THEN 'bad_number:open'
                   WHEN high <> '' AND h IS NULL THEN 'bad_number:high'
                   WHEN low <> '' AND l IS NULL THEN 'bad_number:low'
                   WHEN close <> '' AND c IS NULL THEN 'bad_number:close'
                   WHEN v IS NULL THEN 'bad_number:volume' END AS error
    FROM (
        SELECT *, {{readable_number: open}} AS o, {{readable_number: high}} AS h, {{readable_number: low}} AS l,
               {{readable_number: close}} AS c, TRY_CAST(trunc({{readable_number: volume}}) AS BIGINT) AS v
        FROM $1
    )
)
