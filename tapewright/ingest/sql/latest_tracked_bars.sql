-- The last bar of every tracked symbol, with NaN as null.
SELECT ticker, bar_time, if(isnan(COLUMNS('_price|volume')), NULL, COLUMNS('_price|volume'))
FROM minute_bars
WHERE ticker IN (SELECT ticker FROM tracked_symbols)
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY bar_time DESC) = 1
