-- Each tick of the topic with its company and its ticker's previous daily close.
SELECT message_offset, tick.ticker, trade_timestamp, tick.close_price, company_pk, company_name, sector,
       day.close_price AS previous_close,
       if(tick.close_price > 0, tick.close_price / day.close_price - 1, NULL) AS change_ratio
FROM ${feed_ticks} AS tick
LEFT JOIN ${dim_company} USING (ticker)
LEFT JOIN ${daily_returns} AS day ON day.ticker = tick.ticker AND day.trade_date < trade_timestamp::DATE
QUALIFY row_number() OVER (PARTITION BY message_offset ORDER BY day.trade_date DESC) = 1
