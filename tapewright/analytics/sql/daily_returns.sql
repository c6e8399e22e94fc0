-- Each daily close with its daily and cumulative return.
WITH days AS (
    SELECT ticker, trade_date, arg_max(close_price, trade_timestamp) AS close_price FROM ${priced_staged_bars} GROUP BY ALL
)
SELECT *, lag(trade_date) OVER dates AS previous_date, lag(close_price) OVER dates AS previous_close,
       close_price / previous_close - 1 AS daily_return,
       close_price / first_value(close_price) OVER dates - 1 AS cumulative_return
FROM days
WINDOW dates AS (PARTITION BY ticker ORDER BY trade_date)
