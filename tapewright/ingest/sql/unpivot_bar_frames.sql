-- Each bar as the latest poll saw it.
SELECT ticker, bar_time, open_price, high_price, low_price, close_price, volume, poll_id,
       count(*) OVER (PARTITION BY ticker, bar_time) AS times_seen
FROM ${frame_bars}
QUALIFY row_number() OVER (PARTITION BY ticker, bar_time ORDER BY polled_at DESC, poll_id DESC) = 1
