-- Hourly email totals over the lake that exceed a device's quota (one row per exceeded user row).
WITH mail AS (
    SELECT to_timestamp((epoch_us(e."timestamp") // 3600000000) * 3600) AS "timestamp",
           u.email AS id, CAST(SUM(e.bytes) AS BIGINT) AS value
    FROM usage_lake e JOIN user_metadata u ON e.id = u.id
    WHERE e."timestamp" IS NOT NULL
    GROUP BY 1, 2
)
SELECT u.email, m.value AS usage, u.quota, m."timestamp"
FROM mail m JOIN user_metadata u ON m.id = u.email
WHERE u.quota IS NOT NULL AND m.value > u.quota
