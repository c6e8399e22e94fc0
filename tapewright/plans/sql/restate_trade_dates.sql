-- An earlier price staging with three trade dates rebuilt from the whole log.
WITH stored AS (
    WITH stock_prices_json AS (FROM stock_prices_json WHERE ingestion_time < TIMESTAMPTZ '2026-02-11 14:31:00Z')
    FROM ${stg_stock_prices}
)
FROM stored WHERE (trade_timestamp::DATE BETWEEN '2026-02-10' AND '2026-02-12') IS NOT TRUE
UNION ALL
FROM ${stg_stock_prices} WHERE trade_timestamp::DATE BETWEEN '2026-02-10' AND '2026-02-12'
