-- Whether each known symbol is tracked, has a company record and has fresh prices.
WITH traded AS (
    SELECT ticker, count(*) AS bars, max(trade_timestamp) FILTER (close_price > 0) AS last_trade
    FROM ${stg_stock_prices}
    GROUP BY ALL
)
SELECT ticker, listed IS NOT NULL AS is_tracked, coalesce(bars, 0) AS bar_count, last_trade,
       ingestion_time AS company_loaded_at,
       coalesce(last_trade < max(last_trade) OVER () - INTERVAL 24 HOUR, true) AS stale_price,
       coalesce(ingestion_time < max(ingestion_time) OVER () - INTERVAL 24 HOUR, true) AS stale_company
FROM (SELECT DISTINCT ticker, true AS listed FROM tracked_symbols)
FULL JOIN traded USING (ticker)
FULL JOIN ${stg_company_info} USING (ticker)
WHERE ticker IS NOT NULL
