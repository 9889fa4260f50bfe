-- All three hourly metrics over the whole lake (the batch layer's backfill).
SELECT to_timestamp((epoch_us(e."timestamp") // 3600000000) * 3600) AS "timestamp", e.antenna_id AS id, CAST(SUM(e.bytes) AS BIGINT) AS value, 'antenna_bytes_total' AS type
FROM usage_lake e JOIN user_metadata u ON e.id = u.id
WHERE e."timestamp" IS NOT NULL
GROUP BY 1, 2
UNION ALL
SELECT to_timestamp((epoch_us(e."timestamp") // 3600000000) * 3600) AS "timestamp", u.email AS id, CAST(SUM(e.bytes) AS BIGINT) AS value, 'mail_bytes_total' AS type
FROM usage_lake e JOIN user_metadata u ON e.id = u.id
WHERE e."timestamp" IS NOT NULL
GROUP BY 1, 2
UNION ALL
SELECT to_timestamp((epoch_us(e."timestamp") // 3600000000) * 3600) AS "timestamp", e.app AS id, CAST(SUM(e.bytes) AS BIGINT) AS value, 'app_bytes_total' AS type
FROM usage_lake e JOIN user_metadata u ON e.id = u.id
WHERE e."timestamp" IS NOT NULL
GROUP BY 1, 2
