-- The typed ticks of the topic.
WITH stock_prices_json AS ${landed_messages}
FROM ${keyed_ticks}
