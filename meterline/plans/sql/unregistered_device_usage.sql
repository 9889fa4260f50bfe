-- Devices in the lake without a user row, with their event count, bytes and first and last time.
SELECT id, COUNT(*) AS events, CAST(coalesce(SUM(bytes), 0) AS BIGINT) AS total_bytes,
       MIN("timestamp") AS first_seen, MAX("timestamp") AS last_seen
FROM usage_lake l
WHERE id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM user_metadata u WHERE u.id = l.id)
GROUP BY id
