-- Devices whose own hourly bytes exceed their own quota, per user row.
WITH usage AS (
    SELECT to_timestamp((epoch_us("timestamp") // 3600000000) * 3600) AS "timestamp", id,
           CAST(SUM(bytes) AS BIGINT) AS usage
    FROM usage_lake WHERE "timestamp" IS NOT NULL AND id IS NOT NULL
    GROUP BY 1, 2
)
SELECT u.id, u.email, s.usage, u.quota, s."timestamp"
FROM usage s JOIN user_metadata u ON s.id = u.id
WHERE u.quota IS NOT NULL AND s.usage IS NOT NULL AND s.usage > u.quota
