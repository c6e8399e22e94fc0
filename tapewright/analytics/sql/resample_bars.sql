-- The provider's bars as 5, 15 and 60 minute candles.
SELECT ticker, width_minutes, time_bucket(to_minutes(width_minutes), bar_time) AS window_start,
       arg_min(open_price, bar_time) AS open_price, max(high_price) AS high_price, min(low_price) AS low_price,
       arg_max(close_price, bar_time) AS close_price, sum(greatest(volume, 0)) AS volume, count(*) AS bar_count
FROM (SELECT *, unnest([5, 15, 60]) AS width_minutes FROM ${priced_provider_bars})
WHERE open_price > 0 AND high_price > 0 AND low_price > 0
GROUP BY ALL
