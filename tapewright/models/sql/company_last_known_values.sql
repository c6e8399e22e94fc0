-- The latest non-null value of every attribute of each ticker.
WITH known AS (
    SELECT ticker, arg_min(COLUMNS(['company_name', 'sector', 'industry', 'market_cap', 'currency', 'website']), snapshot_rank)
    FROM ${ranked_snapshots}
    GROUP BY ticker
)
SELECT known.*,
       list_sum([known.company_name IS DISTINCT FROM latest.company_name, known.sector IS DISTINCT FROM latest.sector,
                 known.industry IS DISTINCT FROM latest.industry, known.market_cap IS DISTINCT FROM latest.market_cap,
                 known.currency IS DISTINCT FROM latest.currency, known.website IS DISTINCT FROM latest.website])::INT
           AS filled_fields
FROM known JOIN ${stg_company_info} AS latest USING (ticker)
