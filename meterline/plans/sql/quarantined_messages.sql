-- Broker records whose value is null, empty or not one whole JSON object.
SELECT "partition", "offset", "timestamp", value
FROM antenna_messages
WHERE value IS NULL
   OR NOT coalesce(json_valid(decode(value)), false)
   OR json_type(CASE WHEN json_valid(decode(value)) THEN decode(value) END) <> 'OBJECT'
