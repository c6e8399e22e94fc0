-- Advancing and declining tickers, new highs and new lows, minute by minute.
WITH bars AS (
    SELECT *, max(close_price) OVER earlier AS high, min(close_price) OVER earlier AS low
    FROM ${priced_staged_bars}
    WINDOW earlier AS (PARTITION BY ticker, trade_date ORDER BY trade_timestamp ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT trade_timestamp, count(*) AS tickers,
       count(*) FILTER (bars.close_price > previous_close) AS advancing,
       count(*) FILTER (bars.close_price < previous_close) AS declining,
       count(*) FILTER (bars.close_price = previous_close) AS unchanged,
       count(*) FILTER (bars.close_price > high) AS new_highs,
       count(*) FILTER (bars.close_price < low) AS new_lows
FROM bars JOIN ${daily_returns} USING (ticker, trade_date)
GROUP BY ALL
