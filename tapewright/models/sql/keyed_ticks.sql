-- The accepted ticks with their key, unusable measures as 0, and their rank among the versions of their bar.
WITH zeroed AS (
    SELECT * REPLACE (
        coalesce(close_price, 0) AS close_price, coalesce(open_price, 0) AS open_price,
        coalesce(high_price, 0) AS high_price, coalesce(low_price, 0) AS low_price, coalesce(volume, 0) AS volume)
    FROM ${typed_ticks}
    WHERE is_accepted
)
SELECT *,
       row_number() OVER (
           PARTITION BY transaction_id
           ORDER BY ingestion_time DESC, processing_time DESC NULLS LAST, close_price DESC, open_price DESC,
                    high_price DESC, low_price DESC, volume DESC, trade_timestamp DESC) AS version_rank
FROM zeroed
