-- The five largest over-quota usages of the report built from stored hourly email totals.
WITH report AS (
    SELECT u.email, m.value AS usage, u.quota, m."timestamp"
    FROM bytes_hourly m JOIN user_metadata u ON m.id = u.email
    WHERE m.type = 'mail_bytes_total' AND u.quota IS NOT NULL AND m.value > u.quota
)
SELECT CAST(row_number() OVER (ORDER BY usage DESC, email, "timestamp", quota) AS INTEGER) AS rank,
       email, usage, quota, "timestamp"
FROM report
ORDER BY usage DESC, email, "timestamp", quota
LIMIT 5
