-- Stretches of network use of each device, ended by a pause of 30 minutes.
WITH e AS (
    SELECT *, epoch_us("timestamp") AS us FROM usage_lake WHERE id IS NOT NULL AND "timestamp" IS NOT NULL
), marked AS (
    SELECT *, CASE WHEN us - lag(us) OVER w < 1800000000 THEN 0 ELSE 1 END AS opens FROM e WINDOW w AS (PARTITION BY id ORDER BY us)
), numbered AS (
    SELECT *, SUM(opens) OVER (PARTITION BY id ORDER BY us ROWS UNBOUNDED PRECEDING) AS n FROM marked
)
SELECT id, MIN("timestamp") AS started_at, MAX("timestamp") AS ended_at, COUNT(*) AS events,
       CAST(SUM(bytes) AS BIGINT) AS bytes, COUNT(DISTINCT antenna_id) AS antennas
FROM numbered GROUP BY id, n
