-- One candle per ticker and trade date.
SELECT ticker, trade_date,
       arg_min(open_price, trade_timestamp) AS open_price, max(high_price) AS high_price, min(low_price) AS low_price,
       arg_max(close_price, trade_timestamp) AS close_price, sum(greatest(volume, 0))::BIGINT AS volume,
       sum(close_price * volume) FILTER (volume > 0) / sum(volume) FILTER (volume > 0) AS vwap, count(*) AS bar_count
FROM ${priced_staged_bars}
WHERE least(open_price, high_price, low_price) > 0
GROUP BY ALL
