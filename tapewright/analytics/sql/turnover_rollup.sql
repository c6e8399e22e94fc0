-- Each day's traded volume and value by industry, sector and currency.
SELECT trade_date, ['industry', 'sector', 'currency'][1 + grouping(industry) + grouping(sector)] AS group_level,
       currency, sector, industry, count(DISTINCT ticker) AS tickers, count(*) AS bar_count,
       sum(volume)::BIGINT AS volume, sum(close_price * volume) AS turnover
FROM ${priced_staged_bars} LEFT JOIN ${dim_company} USING (ticker)
WHERE volume > 0
GROUP BY trade_date, currency, ROLLUP (sector, industry)
