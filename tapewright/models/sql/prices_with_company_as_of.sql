-- Each staged bar with the latest snapshot loaded by its trade time.
SELECT transaction_id, bar.ticker, trade_timestamp, close_price,
       snapshot.ingestion_time AS snapshot_time, company_name, sector, market_cap
FROM ${stg_stock_prices} AS bar
LEFT JOIN ${ranked_snapshots} AS snapshot
       ON snapshot.ticker = bar.ticker AND snapshot.ingestion_time <= timezone('UTC', trade_timestamp)
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY snapshot_rank) = 1
