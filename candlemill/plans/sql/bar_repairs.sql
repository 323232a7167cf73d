WITH repaired AS (
    SELECT symbol, date, [open, high, low, close] AS sent, greatest(high, low) AS top, least(high, low) AS bottom,
           list_transform([open, close], lambda price: list_filter(
               [price, round(price / 10, 6), round(price * 10, 6)], lambda reading: reading BETWEEN bottom AND top
           )[1]) AS ends,
           [ends[1], top, bottom, ends[2]] AS prices
    FROM ({{clean_bars}})
)
SELECT symbol, date,
       array_to_string(
           list_filter(['open', 'high', 'low', 'close'], lambda name, place: prices[place] <> sent[place]), ','
       ) AS changed,
       prices[1] AS open, prices[2] AS high, prices[3] AS low, prices[4] AS close
FROM repaired
WHERE list_count(prices) = 4 AND bottom > 0 AND changed <> ''
