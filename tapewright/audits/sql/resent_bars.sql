-- The bars that occur more than once in the raw log.
SELECT transaction_id, count(*) AS copies,
       count(DISTINCT (close_price, open_price, high_price, low_price, volume)) AS versions,
       count(DISTINCT ingestion_time) AS loads, min(ingestion_time) AS first_ingested, max(ingestion_time) AS last_ingested,
       min(close_price) FILTER (close_price > 0) AS min_close, max(close_price) FILTER (close_price > 0) AS max_close
FROM ${keyed_ticks}
GROUP BY ALL
HAVING copies > 1
