-- Metric keys stored more than once per table (null ids equal), with copies and distinct values.
SELECT 'bytes_hourly' AS table_name, "timestamp", id, type, COUNT(*) AS copies,
       COUNT(DISTINCT value) AS distinct_values
FROM bytes_hourly GROUP BY "timestamp", id, type HAVING COUNT(*) > 1
UNION ALL
SELECT 'bytes_stream' AS table_name, "timestamp", id, type, COUNT(*) AS copies,
       COUNT(DISTINCT value) AS distinct_values
FROM bytes_stream GROUP BY "timestamp", id, type HAVING COUNT(*) > 1
