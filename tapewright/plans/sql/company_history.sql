-- One row per stretch of a ticker's snapshots with unchanged attributes.
WITH loads AS (
    SELECT *, [company_name, sector, industry, currency, website] AS attributes
    FROM ${ranked_snapshots}
    WHERE ticker IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ticker, ingestion_time ORDER BY snapshot_rank) = 1
),
changes AS (
    SELECT *, attributes IS DISTINCT FROM lag(attributes) OVER (PARTITION BY ticker ORDER BY ingestion_time) AS is_change
    FROM loads
),
numbered AS (
    SELECT *, (count(*) FILTER (is_change) OVER (PARTITION BY ticker ORDER BY ingestion_time))::INT AS version_no
    FROM changes
)
SELECT ticker, version_no, company_name, sector, industry, currency, website,
       min(ingestion_time) AS valid_from,
       lead(min(ingestion_time)) OVER (PARTITION BY ticker ORDER BY version_no) AS valid_to,
       count(*) AS snapshots
FROM numbered
GROUP BY ticker, version_no, company_name, sector, industry, currency, website
