-- The typed snapshots with their rank among those of their ticker, the latest first.
SELECT *,
       row_number() OVER (
           PARTITION BY ticker
           ORDER BY ingestion_time DESC, extracted_at DESC NULLS LAST, company_name DESC NULLS LAST,
                    sector DESC NULLS LAST, industry DESC NULLS LAST, market_cap DESC NULLS LAST,
                    currency DESC NULLS LAST, website DESC NULLS LAST) AS snapshot_rank
FROM ${parse_companies}
