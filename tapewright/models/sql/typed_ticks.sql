-- Every raw tick with its typed fields, unusable measures as null, its key, and whether it is accepted.
WITH texts AS (
    SELECT *,
           record_content ->> 'ticker' AS ticker,
           record_content ->> 'event_time' AS event_time,
           list_transform(
               record_content ->> ['Close', 'Open', 'High', 'Low', 'Volume'],
               lambda text: if(regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                               AND isfinite(try_cast(text AS DOUBLE)), text, NULL)) AS measures,
           list_transform(
               record_content ->> ['event_time', 'processing_time'],
               lambda text: try_cast(regexp_extract(
                   text, '^(\d{4}-\d\d-\d\d[ T]\d\d:\d\d(:\d\d(\.\d+)?)?)(Z|[+-]\d\d(:?\d\d)?)?$', 1) AS TIMESTAMP)) AS clocks
    FROM stock_prices_json
)
SELECT * EXCLUDE (event_time, measures, clocks),
       measures[1]::DOUBLE AS close_price,
       measures[2]::DOUBLE AS open_price,
       measures[3]::DOUBLE AS high_price,
       measures[4]::DOUBLE AS low_price,
       try_cast(try_cast(measures[5] AS DECIMAL(38, 0)) AS BIGINT) AS volume,
       clocks[1] AS trade_timestamp,
       clocks[2] AS processing_time,
       try_cast(event_time || if(regexp_matches(event_time[11:], '[Z+-]'), '', 'Z') AS TIMESTAMPTZ) AS trade_time,
       md5(coalesce(ticker, '_dbt_utils_surrogate_key_null_') || '-'
           || coalesce(strftime(clocks[1], '%Y-%m-%d %H:%M:%S.%g'), '_dbt_utils_surrogate_key_null_')) AS transaction_id,
       event_time IS NULL OR clocks[1] IS NOT NULL AS is_accepted
FROM texts
