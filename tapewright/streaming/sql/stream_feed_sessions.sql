-- Each ticker's stretches of ticks that lie at most five minutes apart.
WITH steps AS (
    SELECT ticker, ingestion_time, close_price,
           ingestion_time - lag(ingestion_time) OVER (PARTITION BY ticker ORDER BY ingestion_time) AS silence
    FROM ${feed_ticks}
    WHERE ticker IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (silence > INTERVAL 5 MINUTE) OVER (PARTITION BY ticker ORDER BY ingestion_time) AS session_no
    FROM steps
)
SELECT ticker, min(ingestion_time) AS session_start, max(ingestion_time) AS session_end,
       count(*) AS ticks, count(*) FILTER (close_price > 0) AS priced_ticks
FROM numbered
GROUP BY ticker, session_no
