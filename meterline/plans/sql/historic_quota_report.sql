-- Over-quota report of every hour by the user table that was valid in it.
WITH hours AS (
    SELECT DISTINCT (epoch_us("timestamp") // 3600000000) AS h FROM usage_lake WHERE "timestamp" IS NOT NULL
), valid AS (
    SELECT h, c.*, row_number() OVER (PARTITION BY h, c.id ORDER BY version DESC) AS r
    FROM hours JOIN user_changes c ON epoch_us(c.changed_at) < (h + 1) * 3600000000 WHERE c.id IS NOT NULL
), users AS (
    SELECT h, u.id, u.email, u.quota FROM hours CROSS JOIN user_metadata u
    WHERE NOT EXISTS (SELECT 1 FROM valid v WHERE v.h = hours.h AND v.id = u.id)
    UNION ALL
    SELECT h, id, email, quota FROM valid WHERE r = 1 AND NOT deleted
), mail AS (
    SELECT u.h, u.email, CAST(SUM(e.bytes) AS BIGINT) AS usage
    FROM usage_lake e JOIN users u ON e.id = u.id AND epoch_us(e."timestamp") // 3600000000 = u.h
    GROUP BY 1, 2
)
SELECT m.email, m.usage, u.quota, to_timestamp(m.h * 3600) AS "timestamp"
FROM mail m JOIN users u ON u.h = m.h AND u.email = m.email WHERE m.usage > u.quota
