-- Price staging after the staged ticks beyond its high-water mark are upserted.
WITH stored AS MATERIALIZED ${stg_stock_prices},
updates AS MATERIALIZED (
    WITH stock_prices_json AS (
        FROM ${classified_lines}
        WHERE kind = 'price' AND ingestion_time > (SELECT coalesce(max(ingestion_time), '-infinity') FROM stored)
    )
    FROM ${stg_stock_prices}
)
SELECT *, 'kept' AS merge_action FROM stored ANTI JOIN updates USING (transaction_id)
UNION ALL
SELECT *, if(transaction_id IN (SELECT transaction_id FROM stored), 'updated', 'inserted') FROM updates
