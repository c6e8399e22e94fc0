-- The ticks, stale ones aside, whose close is more than one percent from that of their ticker's previous tick.
WITH fresh AS (
    FROM ${feed_ticks}
    WHERE ticker IS NOT NULL AND close_price > 0
    QUALIFY trade_timestamp = max(trade_timestamp) OVER (PARTITION BY ticker ORDER BY message_offset)
)
SELECT message_offset, ticker, trade_timestamp, close_price,
       lag(close_price) OVER (PARTITION BY ticker ORDER BY message_offset) AS previous_close,
       close_price / previous_close - 1 AS change_ratio
FROM fresh
QUALIFY close_price > previous_close * 1.01 OR close_price < previous_close * 0.99
