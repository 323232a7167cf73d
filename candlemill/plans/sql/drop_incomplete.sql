SELECT *
FROM bronze_bars
WHERE COLUMNS(*) IS NOT NULL AND NOT (isnan(open) OR isnan(high) OR isnan(low) OR isnan(close))
