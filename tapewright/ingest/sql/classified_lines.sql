-- The staged lines with their kind, and the raw row that each good one becomes.
WITH documents AS (SELECT *, line_text AS text FROM staged_lines)
SELECT file_id, file_name, put_at,
       if(reason IS NULL, line_text, NULL) AS record_content,
       put_at AS ingestion_time,
       CASE WHEN reason = 'empty' THEN 'blank'
            WHEN reason IS NOT NULL THEN 'rejected'
            WHEN list_contains(json_keys(record_content), 'raw_data') THEN 'company'
            ELSE 'price'
       END AS kind
FROM ${json_faults}
