-- The stretches of more than 15 minutes between two loads of the price log.
WITH loads AS (SELECT ingestion_time AS resumed_at, count(*) AS rows_on_resuming FROM stock_prices_json GROUP BY ALL),
stretches AS (SELECT *, lag(resumed_at) OVER (ORDER BY resumed_at) AS stopped_at FROM loads)
SELECT stopped_at, resumed_at, (epoch_us(resumed_at) - epoch_us(stopped_at)) / 60e6 AS minutes, rows_on_resuming
FROM stretches
WHERE minutes > 15
