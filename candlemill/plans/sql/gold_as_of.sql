WITH early AS (SELECT * FROM bronze_bars WHERE kafka_timestamp < TIMESTAMPTZ '2024-10-01 00:00:00+00'),
past AS (WITH bronze_bars AS (SELECT * FROM early) {{gold_job}}),
present AS ({{gold_job}})
SELECT past.*, present.avg_close AS current_avg_close, past <> present AS restated
FROM past JOIN present ON past.symbol = present.symbol AND past.month = present.month
