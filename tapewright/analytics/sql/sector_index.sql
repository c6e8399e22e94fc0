-- A daily index per sector and currency, weighted by market capitalisation.
WITH days AS (
    SELECT sector, currency, trade_date, count(*) AS members,
           sum(market_cap * daily_return) / sum(market_cap) AS index_return, max(market_cap) / sum(market_cap) AS top_weight
    FROM ${daily_returns} JOIN ${dim_company} USING (ticker)
    WHERE daily_return IS NOT NULL AND sector IS NOT NULL AND currency IS NOT NULL AND market_cap > 0
    GROUP BY ALL
)
SELECT *, 100 * product(1 + index_return) OVER (PARTITION BY sector, currency ORDER BY trade_date) AS index_level FROM days
