-- Every usable company envelope as typed columns.
WITH envelopes AS (SELECT *, record_content ->> '$.raw_data.marketCap' AS cap FROM company_info_json)
SELECT record_content ->> 'ticker' AS ticker,
       record_content ->> '$.raw_data.longName' AS company_name,
       record_content ->> '$.raw_data.sector' AS sector,
       record_content ->> '$.raw_data.industry' AS industry,
       if(regexp_full_match(cap, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'),
          try_cast(try_cast(cap AS DECIMAL(38, 0)) AS BIGINT), NULL) AS market_cap,
       record_content ->> '$.raw_data.currency' AS currency,
       record_content ->> '$.raw_data.website' AS website,
       try_cast(regexp_replace(record_content ->> 'extracted_at', '^(.{10}[ T][\d:.]+)$', '\1Z') AS TIMESTAMPTZ)
           AS extracted_at,
       ingestion_time
FROM envelopes
WHERE cap IS NULL OR market_cap IS NOT NULL
