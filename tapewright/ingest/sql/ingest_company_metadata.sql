-- A summary of each loaded envelope.
SELECT record_content ->> 'ticker' AS ticker,
       record_content ->> 'extracted_at' AS extracted_at,
       ingestion_time,
       record_content ->> '$.raw_data.longName' AS long_name,
       len(json_keys(record_content, '$.raw_data'))::INT AS field_count
FROM ${company_envelopes}
