-- Stored hourly email totals that exceed a device's quota, each stored row on its own.
SELECT u.email, m.value AS usage, u.quota, m."timestamp"
FROM bytes_hourly m JOIN user_metadata u ON m.id = u.email
WHERE m.type = 'mail_bytes_total' AND u.quota IS NOT NULL AND m.value > u.quota
