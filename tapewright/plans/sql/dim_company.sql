-- The current attributes of each ticker under its surrogate key.
SELECT md5(coalesce(ticker, '_dbt_utils_surrogate_key_null_')) AS company_pk, * EXCLUDE (ingestion_time)
FROM ${stg_company_info}
