WITH bars AS (SELECT symbol, date FROM ({{clean_bars}}) WHERE isodow(date) <= 5),
calendar AS (SELECT date, row_number() OVER (ORDER BY date DESC) AS days_back FROM (SELECT DISTINCT date FROM bars)),
watched AS (
    SELECT symbol, min(date) AS first_day FROM watchlist LEFT JOIN bars USING (symbol) GROUP BY symbol
),
expected AS (SELECT symbol, date, days_back FROM watched JOIN calendar ON date > first_day)
SELECT symbol, min(date) AS since, count(*)::INT AS missing_days, if(max(days_back) <= 100, 'recent', 'full') AS extent
FROM expected ANTI JOIN bars USING (symbol, date)
GROUP BY symbol
UNION ALL
SELECT symbol, NULL, NULL, 'full' FROM watched WHERE first_day IS NULL
