-- Each top-level field of each payload, with what cleansing makes of its value.
-- with: payloads
WITH fields AS (
    SELECT sequence_no, arrived_at, field_name, body -> ('/' || field_name) AS value
    FROM (SELECT *, unnest(json_keys(body)) AS field_name FROM payloads)
), typed AS (
    SELECT *, CASE WHEN json_type(value) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                   WHEN json_type(value) = 'VARCHAR' THEN 'string'
                   ELSE lower(coalesce(json_type(value), 'null')) END AS json_type
    FROM fields
)
SELECT *, regexp_full_match(field_name, 'AN([3-9]|10)|SPEED|TORQUE|ID|TIMESTAMP') AS is_declared,
       CASE WHEN json_type = 'null' THEN 'null'
            WHEN field_name = 'TIMESTAMP' THEN IF(
                json_type(value) IN ('BIGINT', 'UBIGINT')
                OR regexp_matches(value ->> '$', '^[\d-]{10}[T ]\d')
                   AND TRY_CAST(value ->> '$' AS TIMESTAMPTZ) IS NOT NULL, 'ok', 'bad')
            WHEN json_type <> 'number' THEN 'bad'
            WHEN value::VARCHAR = 'NaN' THEN 'nan'
            ELSE 'ok' END AS verdict
FROM typed
