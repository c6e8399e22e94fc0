-- The log return of each bar whose ticker has a bar exactly one minute earlier.
WITH bars AS MATERIALIZED ${priced_provider_bars}
SELECT bar.ticker, bar.bar_time, bar.trade_date, ln(bar.close_price / earlier.close_price) AS log_return
FROM bars AS bar JOIN bars AS earlier ON earlier.ticker = bar.ticker AND earlier.bar_time + INTERVAL 1 MINUTE = bar.bar_time
