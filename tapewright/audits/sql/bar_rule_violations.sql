-- One row for each provider bar and rule that it breaks.
WITH bars AS (SELECT *, list_count([open_price, high_price, low_price, close_price, volume]) AS known FROM ${provider_bars})
SELECT ticker, bar_time, unnest(list_filter([
           if(known = 0, 'empty_bar', NULL),
           if(known BETWEEN 1 AND 4, 'partial_bar', NULL),
           if(open_price <= 0 OR high_price <= 0 OR low_price <= 0 OR close_price <= 0, 'price_not_positive', NULL),
           if(volume < 0, 'negative_volume', NULL),
           if(high_price < low_price, 'high_below_low', NULL),
           if(open_price > high_price OR close_price > high_price OR open_price < low_price OR close_price < low_price,
              'outside_range', NULL)
       ], lambda rule: rule IS NOT NULL)) AS rule_name
FROM bars
