WITH bronze_bars AS ({{bronze_job}})
SELECT DISTINCT symbol, date, if(close > open, 'up', 'down') AS direction
FROM ({{valid_rows}})
WHERE open > 0 AND close / open NOT BETWEEN 0.95::DOUBLE AND 1.05::DOUBLE
