-- Each provider bar once, with its UTC day, and with NaN and infinite values as null.
SELECT DISTINCT ticker, bar_time, timezone('UTC', bar_time)::DATE AS trade_date,
       if(isfinite(COLUMNS('_price|volume')), COLUMNS('_price|volume'), NULL)
FROM minute_bars
