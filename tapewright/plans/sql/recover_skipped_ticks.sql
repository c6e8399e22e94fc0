-- The rows in which a full rebuild differs from the incrementally kept price staging.
WITH stored AS MATERIALIZED (SELECT * EXCLUDE (merge_action) FROM ${stg_stock_prices_incremental}),
whole_log AS MATERIALIZED (
    SELECT record_content, ingestion_time FROM stock_prices_json
    UNION ALL
    SELECT record_content, ingestion_time FROM ${classified_lines} WHERE kind = 'price'
),
rebuilt AS (WITH stock_prices_json AS (FROM whole_log) FROM ${stg_stock_prices})
SELECT recovered.*,
       if(stored.transaction_id IS NULL, 'inserted', 'updated') AS merge_action,
       stored.close_price AS old_close_price
FROM (FROM rebuilt EXCEPT FROM stored) AS recovered
LEFT JOIN stored ON stored.transaction_id = recovered.transaction_id
