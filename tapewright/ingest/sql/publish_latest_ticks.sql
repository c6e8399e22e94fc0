-- One message per poll and ticker, from the poll's last bar.
SELECT ticker,
       strftime(timezone('UTC', bar_time), '%Y-%m-%d %H:%M:%S+00:00') AS event_time,
       strftime(timezone('UTC', polled_at), '%Y-%m-%dT%H:%M:%S.%f') AS processing_time,
       if(isfinite(COLUMNS('_price|volume')), COLUMNS('_price|volume'), NULL)
FROM ${frame_bars}
QUALIFY bar_time = max(bar_time) OVER (PARTITION BY poll_id)
