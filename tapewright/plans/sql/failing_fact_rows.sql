-- The fact rows that fail a test. Straight after a build, only a missing company can be the cause.
SELECT 'company_pk' AS column_name, 'not_null' AS check_name, *
FROM ${fact_stock_prices}
WHERE company_pk IS NULL
