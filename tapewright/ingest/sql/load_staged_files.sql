-- What each staged file holds.
SELECT file_id, file_name, put_at,
       count(*) FILTER (kind = 'price') AS price_rows,
       count(*) FILTER (kind = 'company') AS company_rows,
       count(*) FILTER (kind = 'rejected') AS rejected_rows
FROM ${classified_lines}
GROUP BY ALL
