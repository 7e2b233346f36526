-- The stored bars and those that the daily fetch adds.
SELECT * EXCLUDE (bar_id, fetched_at) FROM daily_bars
UNION ALL BY NAME
SELECT * EXCLUDE (fetch_mode) FROM incremental_bar_ingest
