-- Every lake row, unchanged (what a compaction must preserve).
SELECT bytes, "timestamp", app, id, antenna_id, year, month, day, hour FROM usage_lake
