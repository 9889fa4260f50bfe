-- Hourly antenna and app totals: batch rows where the hour and type are covered, else speed minutes.
WITH b AS (
    SELECT DISTINCT "timestamp", id, value, type FROM bytes_hourly
    WHERE type IN ('antenna_bytes_total', 'app_bytes_total')
      AND epoch_us("timestamp") % 3600000000 = 0
), s AS (
    SELECT DISTINCT "timestamp", id, value, type FROM bytes_stream
    WHERE type IN ('antenna_bytes_total', 'app_bytes_total')
), covered AS (SELECT DISTINCT "timestamp", type FROM b)
SELECT "timestamp", id, CAST(SUM(value) AS BIGINT) AS value, type, 'batch' AS source
FROM b GROUP BY "timestamp", type, id
UNION ALL
SELECT h AS "timestamp", id, CAST(SUM(value) AS BIGINT) AS value, type, 'speed' AS source
FROM (SELECT to_timestamp((epoch_us("timestamp") // 3600000000) * 3600) AS h, id, value, type FROM s) x
WHERE NOT EXISTS (SELECT 1 FROM covered c WHERE c."timestamp" = x.h AND c.type = x.type)
GROUP BY h, type, id
