-- The bars whose volume is more than five times the median of the 20 bars before them.
SELECT ticker, bar_time, volume, median(volume) OVER earlier AS baseline, volume / baseline AS spike_ratio
FROM ${provider_bars}
WHERE volume >= 0
WINDOW earlier AS (PARTITION BY ticker ORDER BY bar_time ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER earlier = 20 AND baseline > 0 AND volume > 5 * baseline
