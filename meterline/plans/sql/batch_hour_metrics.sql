-- The three hourly metrics of 2026-02-26 19:00 UTC, from that hour's lake partitions.
WITH hour_rows AS (SELECT * FROM usage_lake WHERE year = 2026 AND month = 2 AND day = 26 AND hour = 19),
joined AS (SELECT e.*, u.email FROM hour_rows e JOIN user_metadata u ON e.id = u.id)
SELECT TIMESTAMPTZ '2026-02-26 19:00:00+00' AS "timestamp", antenna_id AS id, CAST(SUM(bytes) AS BIGINT) AS value, 'antenna_bytes_total' AS type FROM joined GROUP BY antenna_id
UNION ALL
SELECT TIMESTAMPTZ '2026-02-26 19:00:00+00' AS "timestamp", email AS id, CAST(SUM(bytes) AS BIGINT) AS value, 'mail_bytes_total' AS type FROM joined GROUP BY email
UNION ALL
SELECT TIMESTAMPTZ '2026-02-26 19:00:00+00' AS "timestamp", app AS id, CAST(SUM(bytes) AS BIGINT) AS value, 'app_bytes_total' AS type FROM joined GROUP BY app
