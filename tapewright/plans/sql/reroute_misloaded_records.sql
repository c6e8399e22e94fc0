-- The documents that lie in the other feed's log.
SELECT 'stock_prices_json' AS found_in, 'company_info_json' AS belongs_in, record_content ->> 'ticker' AS ticker, *
FROM stock_prices_json
WHERE list_contains(json_keys(record_content), 'raw_data')
UNION ALL
SELECT 'company_info_json', 'stock_prices_json', record_content ->> 'ticker', *
FROM company_info_json
WHERE list_has_any(json_keys(record_content), ['event_time', 'Close'])
  AND NOT list_contains(json_keys(record_content), 'raw_data')
