-- The raw rows that the accepted documents of the tracked tickers become.
WITH documents AS (SELECT *, info_json AS text FROM company_docs WHERE ticker IN (SELECT ticker FROM tracked_symbols))
SELECT json_object('ticker', ticker, 'raw_data', try_cast(info_json AS JSON),
                   'extracted_at', strftime(timezone('UTC', fetched_at), '%Y-%m-%dT%H:%M:%S.%f+00:00'))::VARCHAR
           AS record_content,
       TIMESTAMPTZ '2026-02-21 01:00:00Z' AS ingestion_time
FROM ${json_faults}
WHERE reason IS NULL
