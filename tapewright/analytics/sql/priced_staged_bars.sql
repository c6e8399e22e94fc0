-- The staged bars that have a ticker, a time and a real close.
SELECT *, trade_timestamp::DATE AS trade_date
FROM ${stg_stock_prices}
WHERE ticker IS NOT NULL AND trade_timestamp IS NOT NULL AND close_price > 0
