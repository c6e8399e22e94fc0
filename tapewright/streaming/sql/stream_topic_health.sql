-- The topic's messages, bytes and faults in ten-minute windows that start every five minutes.
WITH stock_prices_json AS ${landed_messages},
windowed AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, sent_at) - to_minutes(unnest([0, 5])) AS window_start
    FROM ${screened_messages} LEFT JOIN ${typed_ticks} USING (message_offset)
)
SELECT window_start, count(*) AS messages, coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes,
       count(reason) AS rejected, count(*) FILTER (reason IS NULL AND coalesce(close_price, 0) <= 0) AS unpriced
FROM windowed
GROUP BY ALL
