-- The company dimension with the load time of each row.
SELECT md5(coalesce(ticker, '_dbt_utils_surrogate_key_null_')) AS company_pk, * FROM ${stg_company_info}
