-- The bars staged with a close of 0 although they once had a real one.
WITH lost AS (
    SELECT transaction_id, arg_min(close_price, version_rank) AS lost_close,
           arg_min(ingestion_time, version_rank) AS lost_ingestion_time, count(*) AS priced_ticks
    FROM ${keyed_ticks}
    WHERE close_price > 0
    GROUP BY ALL
)
SELECT transaction_id, ticker, trade_timestamp, ingestion_time AS zeroed_at, lost_close, lost_ingestion_time, priced_ticks
FROM ${stg_stock_prices} JOIN lost USING (transaction_id)
WHERE close_price = 0
