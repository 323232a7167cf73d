WITH gaps AS (
    SELECT *, if(
        open > 0,
        lag(if(close BETWEEN low AND high, close, NULL)) OVER (PARTITION BY symbol ORDER BY date) / open,
        NULL
    ) AS gap
    FROM ({{clean_bars}})
),
splits AS (
    SELECT *, coalesce(
        list_filter([2, 3, 4, 5, 10, 1 / 2, 1 / 3, 1 / 4, 1 / 5, 1 / 10], lambda k: abs(gap / k - 1) < 0.08)[1], 1
    ) AS split_ratio
    FROM gaps
)
SELECT symbol, date, split_ratio,
       coalesce(product(split_ratio) OVER (
           PARTITION BY symbol ORDER BY date ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING
       ), 1) AS factor,
       close / factor AS adj_close, volume * factor AS adj_volume
FROM splits
