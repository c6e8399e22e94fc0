-- Every usable raw tick as typed columns.
SELECT ticker, close_price, open_price, high_price, low_price, volume, trade_timestamp, processing_time, ingestion_time
FROM ${keyed_ticks}
