-- Five-minute candles of the latest versions of the topic's bars.
SELECT ticker, time_bucket(INTERVAL 5 MINUTE, trade_timestamp) AS window_start,
       arg_min(open_price, trade_timestamp) AS open_price, max(high_price) AS high_price, min(low_price) AS low_price,
       arg_max(close_price, trade_timestamp) AS close_price, sum(greatest(volume, 0))::BIGINT AS volume,
       count(*) AS bar_count
FROM ${stream_latest_prices}
WHERE ticker IS NOT NULL AND trade_timestamp IS NOT NULL AND least(open_price, high_price, low_price, close_price) > 0
GROUP BY ALL
