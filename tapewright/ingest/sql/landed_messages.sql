-- The messages that can be landed, as raw rows ingested when they were sent.
SELECT message_offset, if(reason IS NULL, payload, NULL) AS record_content, sent_at AS ingestion_time
FROM ${screened_messages}
WHERE reason IS NULL
