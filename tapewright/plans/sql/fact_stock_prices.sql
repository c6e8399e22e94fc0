-- The latest close of every bar, with its company key.
SELECT transaction_id, company_pk, ticker, close_price, trade_timestamp
FROM ${stg_stock_prices} LEFT JOIN ${dim_company} USING (ticker)
