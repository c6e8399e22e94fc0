-- The tickers with at least 0.2% of the ticks.
SELECT ticker, count(*) AS approx_ticks, count(*) / sum(count(*)) OVER () AS approx_share,
       (sum(count(*)) OVER ())::BIGINT AS total_ticks
FROM ${keyed_ticks}
WHERE ticker IS NOT NULL
GROUP BY ticker
QUALIFY approx_share >= 0.002
