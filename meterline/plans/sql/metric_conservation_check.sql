-- Per hour, the sums of the antenna, email and app hourly metrics, and whether they agree.
WITH joined AS (
    SELECT to_timestamp((epoch_us(e."timestamp") // 3600000000) * 3600) AS h, e.bytes, e.antenna_id, e.app, u.email
    FROM usage_lake e JOIN user_metadata u ON e.id = u.id
    WHERE e."timestamp" IS NOT NULL
), m AS (
    SELECT h, 'antenna_bytes_total' AS type, SUM(bytes) AS value FROM joined GROUP BY h, antenna_id
    UNION ALL
    SELECT h, 'mail_bytes_total', SUM(bytes) FROM joined GROUP BY h, email
    UNION ALL
    SELECT h, 'app_bytes_total', SUM(bytes) FROM joined GROUP BY h, app
), t AS (
    SELECT h,
           CAST(SUM(value) FILTER (WHERE type = 'antenna_bytes_total') AS BIGINT) AS antenna_total,
           CAST(SUM(value) FILTER (WHERE type = 'mail_bytes_total') AS BIGINT) AS mail_total,
           CAST(SUM(value) FILTER (WHERE type = 'app_bytes_total') AS BIGINT) AS app_total
    FROM m GROUP BY h
)
SELECT h AS "timestamp", antenna_total, mail_total, app_total,
       (antenna_total IS NOT DISTINCT FROM mail_total) AND (mail_total IS NOT DISTINCT FROM app_total) AS balanced
FROM t
