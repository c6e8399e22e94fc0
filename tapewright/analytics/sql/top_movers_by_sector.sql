-- Each day's three biggest gainers and losers in every sector.
SELECT trade_date, sector, if(daily_return > 0, 'gainer', 'loser') AS side,
       (row_number() OVER (PARTITION BY trade_date, sector, side ORDER BY abs(daily_return) DESC, ticker))::INT AS place,
       ticker, company_name, close_price, daily_return
FROM ${daily_returns} JOIN ${dim_company} USING (ticker)
WHERE daily_return <> 0 AND sector IS NOT NULL
QUALIFY place <= 3
