-- The keys of the company documents, by the JSON type of their values.
SELECT member.key AS key_name,
       CASE WHEN member.type = 'VARCHAR' THEN 'string'
            WHEN member.type IN ('BOOLEAN', 'NULL', 'ARRAY', 'OBJECT') THEN lower(member.type)
            ELSE 'number'
       END AS value_type,
       count(*) AS documents, count(DISTINCT record_content ->> 'ticker') AS tickers,
       min(ingestion_time) AS first_seen, max(ingestion_time) AS last_seen
FROM company_info_json JOIN LATERAL json_each(record_content, '$.raw_data') AS member ON true
WHERE json_type(record_content, '$.raw_data') = 'OBJECT'
GROUP BY ALL
