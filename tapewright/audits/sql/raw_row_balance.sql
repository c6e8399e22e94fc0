-- What became of each load day's raw ticks.
WITH fates AS (
    SELECT ingestion_time, 'rejected' AS fate FROM ${typed_ticks} WHERE NOT is_accepted
    UNION ALL
    SELECT ingestion_time, if(version_rank = 1, 'staged', 'superseded') FROM ${keyed_ticks}
)
SELECT timezone('UTC', ingestion_time)::DATE AS load_date,
       count(*) AS raw_rows,
       count(*) FILTER (fate = 'rejected') AS rejected,
       count(*) FILTER (fate = 'superseded') AS superseded,
       count(*) FILTER (fate = 'staged') AS staged
FROM fates
GROUP BY load_date
