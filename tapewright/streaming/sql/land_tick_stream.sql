-- A summary of each landed message.
SELECT message_offset, ingestion_time,
       record_content ->> 'ticker' AS ticker,
       record_content ->> 'event_time' AS event_time,
       strftime(timezone('UTC', ingestion_time), '%Y-%m-%dT%H:%M:%S.%f+00:00') AS stamp,
       list_unique(list_append(json_keys(record_content), 'INGESTION_TIME'))::INT AS key_count
FROM ${landed_messages}
