-- How late and how far out of order ticks arrive, per hour of loading.
WITH ticks AS (
    SELECT time_bucket(INTERVAL 1 HOUR, ingestion_time) AS load_hour,
           (epoch_us(ingestion_time) - epoch_us(trade_time)) / 1e6 AS delay,
           trade_time < max(trade_time) OVER (
               PARTITION BY ticker ORDER BY epoch_us(ingestion_time) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               AS is_overtaken
    FROM ${keyed_ticks}
    WHERE ticker IS NOT NULL AND trade_timestamp IS NOT NULL
)
SELECT load_hour, count(*) AS ticks,
       count(*) FILTER (delay > 300) AS over_five_minutes, count(*) FILTER (delay > 86400) AS over_one_day,
       avg(delay) AS mean_delay, max(delay) AS max_delay, count(*) FILTER (is_overtaken) AS out_of_order
FROM ticks
GROUP BY ALL
