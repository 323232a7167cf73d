WITH files AS (
    SELECT file_id, list_filter(regexp_split_to_array(content, '\r?\n'), lambda l: l <> '') AS lines FROM csv_files
),
lines AS (SELECT file_id, unnest(lines) AS line, generate_subscripts(lines, 1) - 1 AS row_no FROM files),
split AS (
    SELECT file_id, row_no,
           regexp_full_match(line || ',', '(?s)(("([^"]|"")*"([^",][^,]*)?|[^",][^,]*)?,)*') AS closed,
           list_transform(
               regexp_extract_all(line || ',', '(?s)("(?:[^"]|"")*"(?:[^",][^,]*)?|".*|[^,]*),', 1),
               lambda cell: if(
                   cell LIKE '"%',
                   replace(regexp_extract(cell, '^"((?:[^"]|"")*)', 1), '""', '"')
                       || regexp_replace(cell, '^"(?:[^"]|"")*"?', ''),
                   cell
               )
           ) AS cells
    FROM lines
),
bound AS (
    SELECT file_id, row_no,
           coalesce(
               'missing_field:' || list_filter(
                   ['symbol', 'open', 'high', 'low', 'close', 'volume'], lambda name: NOT list_contains(names, name)
               )[1],
               if(len(cells) > len(names) OR NOT closed, 'bad_line', NULL)
           ) AS fault,
           cells[list_position(names, 'symbol')] AS symbol, cells[list_position(names, 'date')] AS date,
           cells[list_position(names, 'open')] AS open, cells[list_position(names, 'high')] AS high,
           cells[list_position(names, 'low')] AS low, cells[list_position(names, 'close')] AS close,
           cells[list_position(names, 'volume')] AS volume
    FROM split JOIN (SELECT file_id, cells AS names FROM split WHERE row_no = 0) USING (file_id)
    WHERE row_no > 0
)
SELECT file_id, row_no, if(error IS NULL, 'stock_prices', 'stocks_dlq') AS topic,
       error, symbol, date, open, high, low, close, volume
FROM ({{validated: bound}})
