-- Daily traffic, events and active devices of registered users at four levels.
WITH e AS (
    SELECT epoch_us(l."timestamp") // 86400000000 AS d, l.antenna_id, l.app, l.bytes, l.id
    FROM usage_lake l JOIN user_metadata u ON l.id = u.id WHERE l."timestamp" IS NOT NULL
)
SELECT to_timestamp(d * 86400) AS "timestamp",
       CASE GROUPING(antenna_id, app) WHEN 0 THEN 'antenna_app' WHEN 1 THEN 'antenna' WHEN 2 THEN 'app' ELSE 'day' END AS level,
       antenna_id, app, CAST(SUM(bytes) AS BIGINT) AS bytes, COUNT(*) AS events, COUNT(DISTINCT id) AS devices
FROM e GROUP BY GROUPING SETS ((d, antenna_id, app), (d, antenna_id), (d, app), (d))
