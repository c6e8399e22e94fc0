-- The regression of each ticker's returns on the median return of the minute.
WITH observed AS (
    SELECT *, median(log_return) OVER (PARTITION BY bar_time) AS market
    FROM ${minute_returns}
    QUALIFY count(*) OVER (PARTITION BY bar_time) >= 5
)
SELECT ticker, count(*) AS observations,
       if(min(log_return) < max(log_return), regr_slope(log_return, market), 0) AS beta,
       if(min(log_return) < max(log_return), corr(log_return, market) ** 2, NULL) AS r_squared
FROM observed
GROUP BY ticker
HAVING observations >= 20 AND min(market) < max(market)
