-- Company staging after the staged snapshots beyond its high-water mark are upserted.
WITH stored AS MATERIALIZED ${stg_company_info},
updates AS MATERIALIZED (
    WITH company_info_json AS (
        FROM ${classified_lines}
        WHERE kind = 'company' AND ingestion_time > (SELECT coalesce(max(ingestion_time), '-infinity') FROM stored)
    )
    FROM ${stg_company_info}
)
SELECT *, 'kept' AS merge_action FROM stored ANTI JOIN updates ON stored.ticker IS NOT DISTINCT FROM updates.ticker
UNION ALL
SELECT *, if(EXISTS (FROM stored WHERE stored.ticker IS NOT DISTINCT FROM updates.ticker), 'updated', 'inserted')
FROM updates
