-- The latest version of each bar in the topic.
WITH stock_prices_json AS ${landed_messages}
FROM ${stg_stock_prices}
