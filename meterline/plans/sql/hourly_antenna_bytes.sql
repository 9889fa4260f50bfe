-- Hourly bytes per antenna over lake events of registered devices.
SELECT to_timestamp((epoch_us(e."timestamp") // 3600000000) * 3600) AS "timestamp", e.antenna_id AS id, CAST(SUM(e.bytes) AS BIGINT) AS value, 'antenna_bytes_total' AS type
FROM usage_lake e JOIN user_metadata u ON e.id = u.id
WHERE e."timestamp" IS NOT NULL
GROUP BY 1, 2
