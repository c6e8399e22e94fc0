-- The staged bars whose time would be another if its offset were applied.
WITH bars AS MATERIALIZED (
    SELECT *, timezone('UTC', trade_time) AS true_time FROM ${keyed_ticks} WHERE version_rank = 1 AND ticker IS NOT NULL
)
SELECT transaction_id, ticker, trade_timestamp,
       date_diff('minute', trade_timestamp, true_time)::INT AS shift_minutes,
       EXISTS (FROM bars AS twin WHERE twin.ticker = bar.ticker AND twin.trade_timestamp = bar.true_time) AS has_twin
FROM bars AS bar
WHERE true_time <> trade_timestamp
