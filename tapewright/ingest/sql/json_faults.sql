-- The rows of "documents", each with the reason why its text is not an acceptable JSON object, if it is not.
-- DuckDB's parser lets bare NaN, Infinity and trailing commas through, so they are looked for outside the strings.
WITH parsed AS (
    SELECT *,
           if(json_valid(text) AND NOT regexp_matches(
               regexp_replace(text, '"([^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[}\]]'), text, NULL) AS value
    FROM documents
)
SELECT * EXCLUDE (value),
       CASE WHEN coalesce(trim(text, ' '), '') = '' THEN 'empty'
            WHEN value IS NULL THEN 'malformed'
            WHEN json_type(value) <> 'OBJECT' THEN 'not_object'
            WHEN list_bool_or(list_transform(
                     list_append(json_extract(value, '$..*'), value::JSON),
                     lambda part: len(json_keys(part)) <> list_unique(json_keys(part)))) THEN 'repeated_key'
       END AS reason
FROM parsed
