-- The volume-weighted mean of the typical price since the start of each bar's day.
WITH bars AS (
    SELECT *, (high_price + low_price + close_price) / 3 AS typical_price, greatest(volume, 0) AS weight
    FROM ${priced_provider_bars}
    WHERE high_price > 0 AND low_price > 0
)
SELECT ticker, bar_time, sum(weight) OVER so_far AS running_volume,
       sum(typical_price * weight) OVER so_far / nullif(running_volume, 0) AS running_vwap,
       running_volume / nullif(sum(weight) OVER (PARTITION BY ticker, trade_date), 0) AS volume_share
FROM bars
WINDOW so_far AS (PARTITION BY ticker, trade_date ORDER BY bar_time)
