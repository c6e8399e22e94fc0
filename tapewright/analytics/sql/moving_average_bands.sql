-- The mean of the last 20 closes, with a band of two standard deviations either side.
SELECT ticker, bar_time, close_price,
       if(count(*) OVER recent = 20, avg(close_price) OVER recent, NULL) AS moving_average,
       moving_average + 2 * stddev_pop(close_price) OVER recent AS upper_band,
       moving_average - 2 * stddev_pop(close_price) OVER recent AS lower_band
FROM ${priced_provider_bars}
WINDOW recent AS (PARTITION BY ticker ORDER BY bar_time ROWS 19 PRECEDING)
