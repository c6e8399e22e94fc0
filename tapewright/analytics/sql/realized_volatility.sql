-- Each ticker's daily volatility, from its one-minute returns.
SELECT ticker, trade_date, count(*) AS return_count, sqrt(sum(log_return ** 2)) AS volatility,
       sqrt(sum(least(log_return, 0) ** 2)) AS downside_volatility, max(abs(log_return)) AS largest_move
FROM ${minute_returns}
GROUP BY ALL
