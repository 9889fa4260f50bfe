-- Total bytes per app over distinct stored one-minute app rows, and its number of windows.
WITH r AS (SELECT DISTINCT "timestamp", id, value FROM bytes_stream WHERE type = 'app_bytes_total')
SELECT id AS app, CAST(SUM(value) AS BIGINT) AS total_bytes, COUNT(DISTINCT "timestamp") AS windows
FROM r GROUP BY id
