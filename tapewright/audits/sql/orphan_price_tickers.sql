-- The tickers that have bars but no company.
WITH dimension AS MATERIALIZED ${dim_company}
SELECT ticker, count(*) AS bar_count, min(trade_timestamp) AS first_trade, max(trade_timestamp) AS last_trade,
       (SELECT min(ticker) FROM dimension WHERE upper(trim(dimension.ticker, ' ')) = upper(trim(bar.ticker, ' ')))
           AS likely_ticker
FROM ${stg_stock_prices} AS bar ANTI JOIN dimension USING (ticker)
WHERE ticker IS NOT NULL
GROUP BY ticker
