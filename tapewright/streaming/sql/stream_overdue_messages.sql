-- The messages that no raw row matches within ten minutes.
WITH sends AS (
    SELECT message_offset, ingestion_time AS sent_at, record_content ->> ['ticker', 'event_time', 'processing_time'] AS send
    FROM ${landed_messages}
),
landings AS (SELECT ingestion_time, record_content ->> ['ticker', 'event_time', 'processing_time'] AS send FROM stock_prices_json)
SELECT message_offset, sent_at, send[1] AS ticker, send[2] AS event_time
FROM sends
ANTI JOIN landings ON landings.send = sends.send AND ingestion_time BETWEEN sent_at AND sent_at + INTERVAL 10 MINUTE
WHERE list_count(send) = 3
