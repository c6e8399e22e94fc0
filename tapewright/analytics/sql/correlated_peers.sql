-- Each ticker's three best correlated peers in its industry.
WITH returns AS MATERIALIZED (
    SELECT ticker, industry, bar_time, log_return FROM ${minute_returns} JOIN ${dim_company} USING (ticker)
),
peers AS (
    SELECT own.ticker, peer.ticker AS peer_ticker, industry, count(*) AS shared_minutes,
           corr(own.log_return, peer.log_return) AS correlation
    FROM returns AS own JOIN returns AS peer USING (industry, bar_time)
    WHERE own.ticker <> peer.ticker
    GROUP BY ALL
    HAVING shared_minutes >= 20 AND min(own.log_return) < max(own.log_return) AND min(peer.log_return) < max(peer.log_return)
)
SELECT ticker, (row_number() OVER (PARTITION BY ticker ORDER BY round(correlation, 9) DESC, peer_ticker))::INT AS place,
       peer_ticker, industry, shared_minutes, correlation
FROM peers
QUALIFY place <= 3
