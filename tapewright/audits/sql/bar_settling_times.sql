-- Per trade date, how soon bars had the values that staging ends up with, and kept them.
WITH ticks AS (
    SELECT *, count(DISTINCT (close_price, open_price, high_price, low_price, volume))
                  OVER (PARTITION BY transaction_id ORDER BY version_rank) AS values_from_here_on
    FROM ${keyed_ticks}
    WHERE ticker IS NOT NULL AND trade_timestamp IS NOT NULL
), bars AS (
    SELECT min(trade_timestamp)::DATE AS trade_date, min(epoch_us(ingestion_time) - epoch_us(trade_time)) / 1e6 AS wait
    FROM ticks
    WHERE values_from_here_on = 1
    GROUP BY transaction_id
)
SELECT trade_date, count(*) AS bars,
       count_if(wait <= 120) AS within_two_minutes,
       count_if(wait <= 3600) AS within_one_hour,
       count_if(wait <= 86400) AS within_one_day,
       max(wait) AS longest_wait
FROM bars
GROUP BY trade_date
