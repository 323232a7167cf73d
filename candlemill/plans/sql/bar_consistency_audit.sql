SELECT *
FROM (
    SELECT symbol, date,
           unnest([
               if(high < low, 'high_below_low', NULL),
               if(open < low OR open > high, 'open_outside', NULL),
               if(close < low OR close > high, 'close_outside', NULL),
               if(open <= 0 OR high <= 0 OR low <= 0, 'non_positive_price', NULL)
           ]) AS rule,
           open, high, low, close
    FROM ({{clean_bars}})
)
WHERE rule IS NOT NULL
