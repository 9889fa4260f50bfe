-- The lake rows of 2026-02-26 19:00 UTC with their partition columns.
SELECT bytes, "timestamp", app, id, antenna_id, year, month, day, hour
FROM usage_lake WHERE year = 2026 AND month = 2 AND day = 26 AND hour = 19
