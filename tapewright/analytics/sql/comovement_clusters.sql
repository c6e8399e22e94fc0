-- The tickers that chains of strongly correlated peers connect.
WITH RECURSIVE strong AS MATERIALIZED (FROM ${correlated_peers} WHERE round(correlation, 9) >= 0.6),
links AS (SELECT DISTINCT unnest([ticker, peer_ticker]) AS ticker, unnest([peer_ticker, ticker]) AS neighbour FROM strong),
reached (ticker, origin) AS (
    SELECT DISTINCT ticker, ticker FROM minute_bars
    UNION
    SELECT neighbour, origin FROM reached JOIN links USING (ticker)
)
SELECT ticker, min(origin) AS cluster_id, count(*) OVER (PARTITION BY min(origin)) AS cluster_size,
       (SELECT count(*) FROM links WHERE links.ticker = reached.ticker) AS neighbours
FROM reached
GROUP BY ticker
