-- Each ticker's deepest fall from an earlier peak.
WITH bars AS (
    SELECT *, max(close_price) OVER (PARTITION BY ticker ORDER BY bar_time) AS peak FROM ${priced_provider_bars}
),
troughs AS (
    SELECT ticker, peak, 1 - close_price / peak AS max_drawdown, if(max_drawdown > 0, bar_time, NULL) AS trough_time
    FROM bars
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY max_drawdown DESC, bar_time) = 1
)
SELECT ticker, max_drawdown,
       min(bar_time) FILTER (bar_time < trough_time AND close_price = troughs.peak) AS peak_time,
       trough_time,
       min(bar_time) FILTER (bar_time > trough_time AND close_price >= troughs.peak) AS recovery_time
FROM troughs JOIN bars USING (ticker)
GROUP BY ALL
