-- The six tests of the typed feeds.
WITH ticks AS MATERIALIZED ${keyed_ticks},
companies AS MATERIALIZED ${parse_companies},
checks (table_name, column_name, check_name, failures) AS (
    VALUES
    ('ticks', 'transaction_id', 'unique',
     (SELECT count(*) FROM (SELECT 1 FROM ticks GROUP BY transaction_id HAVING count(transaction_id) > 1))),
    ('ticks', 'trade_timestamp', 'not_null', (SELECT count(*) FROM ticks WHERE trade_timestamp IS NULL)),
    ('ticks', 'ticker', 'not_null', (SELECT count(*) FROM ticks WHERE ticker IS NULL)),
    ('ticks', 'ticker', 'relationships', (SELECT count(ticker) FROM ticks ANTI JOIN companies USING (ticker))),
    ('companies', 'ticker', 'unique',
     (SELECT count(*) FROM (SELECT 1 FROM companies GROUP BY ticker HAVING count(ticker) > 1))),
    ('companies', 'ticker', 'not_null', (SELECT count(*) FROM companies WHERE ticker IS NULL))
)
SELECT table_name, column_name, check_name,
       if(table_name = 'ticks', (SELECT count(*) FROM ticks), (SELECT count(*) FROM companies)) AS rows_checked,
       failures, failures = 0 AS passed
FROM checks
