-- The raw price log without repeats, and without old ticks that a later load supersedes.
SELECT DISTINCT record_content, ingestion_time
FROM ${typed_ticks}
QUALIFY NOT is_accepted
     OR ingestion_time >= TIMESTAMPTZ '2026-02-16 00:00:00Z'
     OR ingestion_time = max(ingestion_time) OVER (PARTITION BY is_accepted, transaction_id)
