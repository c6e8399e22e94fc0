-- Price staging with its missing and emptied bars filled from the provider.
WITH stored AS MATERIALIZED ${stg_stock_prices},
candidates AS (
    SELECT DISTINCT ticker, coalesce(COLUMNS('_price'), 0), coalesce(try_cast(round(volume) AS BIGINT), 0) AS volume,
           timezone('UTC', bar_time) AS trade_timestamp,
           md5(ticker || '-' || strftime(trade_timestamp, '%Y-%m-%d %H:%M:%S.%g')) AS transaction_id
    FROM ${priced_provider_bars}
    WHERE ticker IN (SELECT ticker FROM tracked_symbols)
),
written AS (
    SELECT candidates.*, if(stored.transaction_id IS NULL, 'inserted', 'updated') AS merge_action
    FROM candidates LEFT JOIN stored USING (transaction_id)
    WHERE coalesce(stored.close_price, 0) = 0
)
SELECT *, 'kept' AS merge_action FROM stored ANTI JOIN written USING (transaction_id)
UNION ALL BY NAME
FROM written
