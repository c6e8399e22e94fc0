-- The sends that the raw log holds more or less often than the topic.
WITH sends AS (
    SELECT record_content ->> ['ticker', 'event_time', 'processing_time'] AS send,
           count(*) AS sent_count, min(ingestion_time) AS first_sent_at
    FROM ${landed_messages}
    GROUP BY ALL
),
landings AS (
    SELECT record_content ->> ['ticker', 'event_time', 'processing_time'] AS landing, count(*) AS copies
    FROM stock_prices_json
    GROUP BY ALL
)
SELECT send[1] AS ticker, send[2] AS event_time, send[3] AS processing_time,
       sent_count, coalesce(copies, 0) AS landed_count, first_sent_at,
       CASE WHEN landed_count > sent_count THEN 'duplicated'
            WHEN first_sent_at < (SELECT max(ingestion_time) FROM stock_prices_json) THEN 'lost'
            ELSE 'pending'
       END AS status
FROM sends LEFT JOIN landings ON send IS NOT DISTINCT FROM landing
WHERE sent_count <> landed_count
