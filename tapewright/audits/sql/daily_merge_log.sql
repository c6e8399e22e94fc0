-- What an incremental run at the end of each load day reads, inserts and updates.
WITH ticks AS (
    SELECT transaction_id, ingestion_time, timezone('UTC', ingestion_time)::DATE AS run_date,
           run_date = min(run_date) OVER (PARTITION BY transaction_id) AS is_new
    FROM ${keyed_ticks}
),
runs AS (
    SELECT run_date, max(ingestion_time) AS mark_after, count(*) AS rows_read,
           count(DISTINCT transaction_id) FILTER (is_new) AS inserted,
           count(DISTINCT transaction_id) FILTER (NOT is_new) AS updated
    FROM ticks
    GROUP BY ALL
)
SELECT run_date, lag(mark_after) OVER (ORDER BY run_date) AS mark_before, mark_after, rows_read, inserted, updated,
       (sum(inserted) OVER (ORDER BY run_date))::BIGINT AS table_rows
FROM runs
