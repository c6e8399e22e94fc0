-- The fact rows that are new or changed since an earlier build.
WITH former AS (
    WITH stock_prices_json AS (FROM stock_prices_json WHERE ingestion_time < TIMESTAMPTZ '2026-02-17 14:31:00Z'),
         company_info_json AS (FROM company_info_json WHERE ingestion_time < TIMESTAMPTZ '2026-02-17 14:31:00Z')
    FROM ${fact_stock_prices}
)
SELECT fact.*,
       if(former.transaction_id IS NULL, 'inserted', 'updated') AS merge_action,
       former.close_price AS old_close_price,
       former.company_pk AS old_company_pk
FROM ${fact_stock_prices} AS fact LEFT JOIN former USING (transaction_id)
WHERE fact.close_price IS DISTINCT FROM former.close_price OR fact.company_pk IS DISTINCT FROM former.company_pk
