-- The six tests of the dimension and the fact.
WITH dimension AS MATERIALIZED ${dim_company},
fact AS MATERIALIZED ${fact_stock_prices},
checks (table_name, column_name, check_name, failures) AS (
    VALUES
    ('dim_company', 'company_pk', 'unique',
     (SELECT count(*) FROM (SELECT 1 FROM dimension GROUP BY company_pk HAVING count(company_pk) > 1))),
    ('dim_company', 'company_pk', 'not_null', (SELECT count(*) FROM dimension WHERE company_pk IS NULL)),
    ('fact_stock_prices', 'transaction_id', 'unique',
     (SELECT count(*) FROM (SELECT 1 FROM fact GROUP BY transaction_id HAVING count(transaction_id) > 1))),
    ('fact_stock_prices', 'transaction_id', 'not_null', (SELECT count(*) FROM fact WHERE transaction_id IS NULL)),
    ('fact_stock_prices', 'company_pk', 'not_null', (SELECT count(*) FROM fact WHERE company_pk IS NULL)),
    ('fact_stock_prices', 'company_pk', 'relationships',
     (SELECT count(company_pk) FROM fact ANTI JOIN dimension USING (company_pk)))
)
SELECT *, failures = 0 AS passed FROM checks
