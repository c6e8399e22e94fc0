-- How the staged closes agree with the provider's, per ticker and day.
WITH staged AS (
    SELECT ticker, trade_timestamp, close_price AS ours
    FROM ${stg_stock_prices}
    WHERE ticker IS NOT NULL AND trade_timestamp IS NOT NULL
),
provided AS (
    SELECT ticker, timezone('UTC', bar_time) AS trade_timestamp, coalesce(close_price, 0) AS theirs FROM ${provider_bars}
)
SELECT ticker, trade_timestamp::DATE AS trade_date,
       count(*) FILTER (abs(ours - theirs) <= 0.000001) AS equal_bars,
       count(*) FILTER (abs(ours - theirs) > 0.000001) AS differing_bars,
       count(*) FILTER (theirs IS NULL) AS only_staged,
       count(*) FILTER (ours IS NULL) AS only_provider,
       max(abs(ours - theirs)) FILTER (ours > 0 AND theirs > 0) AS max_close_gap
FROM staged FULL JOIN provided USING (ticker, trade_timestamp)
GROUP BY ALL
