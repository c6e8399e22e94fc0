-- The ticks that change the measures of their bar.
WITH changes AS (
    SELECT message_offset, ticker, trade_timestamp, close_price, open_price, high_price, low_price, volume
    FROM ${feed_ticks}
    QUALIFY (close_price, open_price, high_price, low_price, volume) IS DISTINCT FROM
            lag((close_price, open_price, high_price, low_price, volume))
                OVER (PARTITION BY ticker, trade_timestamp ORDER BY message_offset)
)
SELECT *, (row_number() OVER (PARTITION BY ticker, trade_timestamp ORDER BY message_offset))::INT AS revision
FROM changes
