-- Every company with its last price, the close of the date before, and the range of its closes.
WITH bars AS (SELECT *, max(trade_date) OVER (PARTITION BY ticker) AS last_date FROM ${priced_staged_bars})
SELECT ticker, company_name, sector, currency,
       max(trade_timestamp) AS last_trade,
       arg_max(close_price, trade_timestamp) AS last_price,
       arg_max(close_price, trade_timestamp) FILTER (trade_date < last_date) AS previous_close,
       last_price / previous_close - 1 AS change_ratio,
       max(close_price) AS period_high, min(close_price) AS period_low
FROM ${dim_company} LEFT JOIN bars USING (ticker)
WHERE ticker IS NOT NULL
GROUP BY ticker, company_name, sector, currency
