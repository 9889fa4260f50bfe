-- Every broker record decoded into a typed usage event.
WITH parsed AS (
    SELECT "partition", "offset", "timestamp" AS broker_timestamp,
           CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
                THEN decode(value) END AS j
    FROM antenna_messages
), fields AS (
    SELECT "partition", "offset", broker_timestamp,
           json_type(j, '$.timestamp') AS t1_type, json_extract_string(j, '$.timestamp') AS t1,
           json_type(j, '$.timestmap') AS t2_type, json_extract_string(j, '$.timestmap') AS t2,
           json_type(j, '$.bytes') AS b_type, json_extract_string(j, '$.bytes') AS b,
           json_type(j, '$.app') AS app_type, json_extract_string(j, '$.app') AS app,
           json_type(j, '$.id') AS id_type, json_extract_string(j, '$.id') AS id,
           json_type(j, '$.antenna_id') AS ant_type, json_extract_string(j, '$.antenna_id') AS antenna_id
    FROM parsed
), decoded AS (
    SELECT "partition", "offset", broker_timestamp,
           CASE WHEN b_type IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(b AS BIGINT) END AS bytes,
           COALESCE(
               CASE WHEN t1_type IN ('UBIGINT', 'BIGINT') AND abs(TRY_CAST(t1 AS HUGEINT)) <= 9223372036854
                        THEN to_timestamp(TRY_CAST(t1 AS BIGINT))
                    WHEN t1_type = 'VARCHAR' AND regexp_matches(t1, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)$')
                        THEN TRY_CAST(t1 AS TIMESTAMPTZ) END,
               CASE WHEN t2_type IN ('UBIGINT', 'BIGINT') AND abs(TRY_CAST(t2 AS HUGEINT)) <= 9223372036854
                        THEN to_timestamp(TRY_CAST(t2 AS BIGINT))
                    WHEN t2_type = 'VARCHAR' AND regexp_matches(t2, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)$')
                        THEN TRY_CAST(t2 AS TIMESTAMPTZ) END) AS "timestamp",
           CASE WHEN app_type IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE') THEN app END AS app,
           CASE WHEN id_type IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE') THEN id END AS id,
           CASE WHEN ant_type IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE') THEN antenna_id END AS antenna_id
    FROM fields
)
SELECT "partition", "offset", bytes, "timestamp", app, id, antenna_id FROM decoded
