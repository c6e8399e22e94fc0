-- The fact with its companies, after the day's company documents are loaded.
WITH company_info_json AS (FROM company_info_json UNION ALL BY NAME FROM ${company_envelopes})
SELECT fact.*, company_name, sector, market_cap
FROM ${fact_stock_prices} AS fact LEFT JOIN ${dim_company} USING (company_pk)
