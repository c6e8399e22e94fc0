-- The last known close at every fifth minute from a ticker's first bar of a day to its last.
WITH bars AS MATERIALIZED ${priced_provider_bars},
grid AS (
    SELECT ticker, unnest(generate_series(
               time_bucket(INTERVAL 5 MINUTE, min(bar_time) + INTERVAL 4 MINUTE), max(bar_time), INTERVAL 5 MINUTE)) AS grid_time
    FROM bars
    GROUP BY ticker, trade_date
)
SELECT grid.ticker, grid_time, close_price, bar_time AS source_time, bar_time < grid_time AS is_filled
FROM grid ASOF JOIN bars ON bars.ticker = grid.ticker AND grid_time >= bar_time
