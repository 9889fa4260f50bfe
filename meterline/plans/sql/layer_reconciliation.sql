-- Batch hourly totals against speed minutes summed to the hour, where both layers have rows.
WITH b AS (
    SELECT "timestamp", type, id, CAST(SUM(value) AS BIGINT) AS batch_value
    FROM (SELECT DISTINCT "timestamp", id, value, type FROM bytes_hourly
          WHERE type IN ('antenna_bytes_total', 'app_bytes_total') AND id IS NOT NULL
            AND epoch_us("timestamp") % 3600000000 = 0) x
    GROUP BY 1, 2, 3
), s AS (
    SELECT to_timestamp((epoch_us("timestamp") // 3600000000) * 3600) AS "timestamp", type, id,
           CAST(SUM(value) AS BIGINT) AS speed_value
    FROM (SELECT DISTINCT "timestamp", id, value, type FROM bytes_stream
          WHERE type IN ('antenna_bytes_total', 'app_bytes_total') AND id IS NOT NULL) x
    GROUP BY 1, 2, 3
)
SELECT b."timestamp", b.id, b.type, b.batch_value, s.speed_value, s.speed_value - b.batch_value AS difference
FROM b JOIN s ON b."timestamp" = s."timestamp" AND b.type = s.type AND b.id = s.id
