-- Per hour: all lake bytes, bytes of joined events, bytes of devices without a user row.
WITH lake AS (
    SELECT to_timestamp((epoch_us("timestamp") // 3600000000) * 3600) AS h, id, bytes
    FROM usage_lake WHERE "timestamp" IS NOT NULL
), allb AS (
    SELECT h, CAST(coalesce(SUM(bytes), 0) AS BIGINT) AS all_bytes FROM lake GROUP BY h
), joined AS (
    SELECT l.h, CAST(coalesce(SUM(l.bytes), 0) AS BIGINT) AS joined_bytes
    FROM lake l JOIN user_metadata u ON l.id = u.id GROUP BY l.h
), unreg AS (
    SELECT h, CAST(coalesce(SUM(bytes), 0) AS BIGINT) AS unregistered_bytes FROM lake l
    WHERE l.id IS NULL OR NOT EXISTS (SELECT 1 FROM user_metadata u WHERE u.id = l.id)
    GROUP BY h
)
SELECT a.h AS "timestamp", a.all_bytes, coalesce(j.joined_bytes, 0) AS joined_bytes,
       coalesce(r.unregistered_bytes, 0) AS unregistered_bytes
FROM allb a LEFT JOIN joined j ON a.h = j.h LEFT JOIN unreg r ON a.h = r.h
