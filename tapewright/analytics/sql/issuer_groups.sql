-- The tickers that chains of shared names or websites connect.
WITH RECURSIVE labels AS MATERIALIZED (
    SELECT DISTINCT ticker, unnest(['name', 'site']) AS kind, nullif(lower(trim(unnest([company_name, website]), ' ')), '') AS label
    FROM ${parse_companies}
    WHERE ticker IS NOT NULL
),
reached (ticker, origin) AS (
    SELECT DISTINCT ticker, ticker FROM labels
    UNION
    SELECT other.ticker, origin FROM reached JOIN labels USING (ticker) JOIN labels AS other USING (kind, label)
)
SELECT ticker, min(origin) AS issuer_id, count(*) OVER (PARTITION BY min(origin)) AS listings
FROM reached
GROUP BY ticker
