-- The latest version of each bar.
SELECT ticker, close_price, open_price, high_price, low_price, volume, trade_timestamp, ingestion_time, transaction_id
FROM ${keyed_ticks}
WHERE version_rank = 1
