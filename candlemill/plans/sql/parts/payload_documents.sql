SELECT *, coalesce(json_type(doc, '$."Time Series (Daily)"') = 'OBJECT', false) AS has_series
FROM (SELECT *, {{json_object: payload}} AS doc FROM quote_payloads)
