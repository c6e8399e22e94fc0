-- The fact with its companies, built from the topic and the company documents alone.
WITH stock_prices_json AS ${landed_messages}, company_info_json AS ${company_envelopes}
SELECT fact.*, company_name, sector, currency
FROM ${fact_stock_prices} AS fact LEFT JOIN ${dim_company} USING (company_pk)
