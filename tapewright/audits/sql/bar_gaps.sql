-- The runs of five minutes or more without a price between two bars of one ticker and date.
WITH steps AS (
    SELECT ticker, date_trunc('minute', trade_timestamp) AS minute,
           lag(minute) OVER (PARTITION BY ticker, trade_date ORDER BY trade_timestamp) AS previous
    FROM ${priced_staged_bars}
)
SELECT ticker, previous + INTERVAL 1 MINUTE AS gap_start, minute - INTERVAL 1 MINUTE AS gap_end,
       (date_diff('minute', previous, minute) - 1)::INT AS missing_minutes
FROM steps
WHERE missing_minutes >= 5
