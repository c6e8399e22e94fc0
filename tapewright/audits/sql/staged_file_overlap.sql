-- Per staged file, its documents that a raw log holds, that an earlier upload holds and that are new, and its rejects.
WITH lines AS (
    SELECT *, record_content IS NOT NULL AS is_document,
           record_content IN (SELECT record_content FROM stock_prices_json
                              UNION SELECT record_content FROM company_info_json) AS is_loaded,
           rank() OVER (PARTITION BY record_content ORDER BY put_at, file_id) = 1 AS is_first
    FROM ${classified_lines}
)
SELECT file_id, file_name, put_at,
       count_if(is_document AND is_loaded) AS already_loaded,
       count_if(is_document AND NOT is_loaded AND NOT is_first) AS in_earlier_upload,
       count_if(is_document AND NOT is_loaded AND is_first) AS new_lines,
       count_if(kind = 'rejected') AS rejected_lines
FROM lines
GROUP BY ALL
