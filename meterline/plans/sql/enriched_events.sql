-- Lake events joined to the user rows with exactly their device id.
SELECT e.bytes, e."timestamp", e.app, e.antenna_id, e.year, e.month, e.day, e.hour,
       e.id, u.name, u.email, u.quota
FROM usage_lake e JOIN user_metadata u ON e.id = u.id
