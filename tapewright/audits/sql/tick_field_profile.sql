-- How each measure is written in each day's raw ticks.
WITH fields AS (
    SELECT timezone('UTC', ingestion_time)::DATE AS load_date, field,
           json_type(record_content, field) AS type,
           coalesce(regexp_full_match(record_content ->> field, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                    AND isfinite(try_cast(record_content ->> field AS DOUBLE)), false) AS is_numeric
    FROM (SELECT *, unnest(['Open', 'High', 'Low', 'Close', 'Volume']) AS field FROM stock_prices_json)
)
SELECT load_date, field,
       count(*) FILTER (type IS NULL) AS missing_count,
       count(*) FILTER (type = 'NULL') AS null_count,
       count(*) FILTER (is_numeric AND type <> 'VARCHAR') AS number_count,
       count(*) FILTER (is_numeric AND type = 'VARCHAR') AS numeric_text_count,
       count(*) FILTER (NOT is_numeric AND type <> 'NULL') AS unusable_count
FROM fields
GROUP BY ALL
