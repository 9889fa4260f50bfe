-- The archive after archiving 2026-02-26 19:00 and 20:00 UTC: those hours' raw lake rows.
SELECT bytes, "timestamp", app, id, antenna_id, year, month, day, hour
FROM usage_lake WHERE year = 2026 AND month = 2 AND day = 26 AND hour IN (19, 20)
