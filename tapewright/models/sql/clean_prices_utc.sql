-- One tick per ticker and instant, a priced one beating an empty one.
SELECT ticker, trade_time, close_price, open_price, high_price, low_price, volume, ingestion_time
FROM ${typed_ticks}
WHERE ticker IS NOT NULL AND trade_timestamp IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY ticker, trade_time
    ORDER BY close_price IS NULL, ingestion_time DESC, processing_time DESC NULLS LAST, close_price DESC NULLS LAST,
             open_price DESC NULLS LAST, high_price DESC NULLS LAST, low_price DESC NULLS LAST,
             volume DESC NULLS LAST) = 1
