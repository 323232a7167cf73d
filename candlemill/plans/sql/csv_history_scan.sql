SELECT *
FROM (
    SELECT line_no, symbol, {{readable_date: date}} AS date,
           {{readable_number: open}} AS open, {{readable_number: high}} AS high, {{readable_number: low}} AS low,
           {{readable_number: close}} AS close, {{readable_number: volume}} AS volume
    FROM history_rows
)
WHERE symbol <> '' AND date IS NOT NULL
