-- Hourly bytes per registered device over the lake (each event once).
SELECT to_timestamp((epoch_us(e."timestamp") // 3600000000) * 3600) AS "timestamp", e.id,
       CAST(SUM(e.bytes) AS BIGINT) AS value, 'id_bytes_total' AS type
FROM usage_lake e
WHERE e.id IN (SELECT id FROM user_metadata) AND e."timestamp" IS NOT NULL
GROUP BY 1, 2
