-- The latest snapshot of each ticker.
SELECT * EXCLUDE (extracted_at, snapshot_rank) FROM ${ranked_snapshots} WHERE snapshot_rank = 1
