SELECT *
FROM ({{drop_incomplete}})
WHERE close > 0 AND volume > 0 AND greatest(abs(open), abs(high), abs(low), abs(close)) < 1e11
