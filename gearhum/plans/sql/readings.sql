-- Each reading with its record's columns. Only an unquoted number's JSON text casts to a number.
-- with: payloads
SELECT sequence_no, shard, arrived_at,
       TRY_CAST((body -> 'ID')::VARCHAR AS DOUBLE) AS turbine_id,
       CASE WHEN json_type(body -> 'TIMESTAMP') IN ('BIGINT', 'UBIGINT')
            THEN make_timestamp(TRY_CAST(body ->> 'TIMESTAMP' AS BIGINT) * 1000000)
            WHEN regexp_matches(body ->> 'TIMESTAMP', '^[\d-]{10}[T ][\d:.]{5,}[Z+-]')
            THEN TRY_CAST(body ->> 'TIMESTAMP' AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
            WHEN regexp_full_match(body ->> 'TIMESTAMP', '[\d-]{10}[T ][\d:.]{5,}')
            THEN TRY_CAST(body ->> 'TIMESTAMP' AS TIMESTAMP) END AS reading_ts,
       TRY_CAST((body -> 'AN3')::VARCHAR AS DOUBLE) AS an3,
       TRY_CAST((body -> 'AN4')::VARCHAR AS DOUBLE) AS an4,
       TRY_CAST((body -> 'AN5')::VARCHAR AS DOUBLE) AS an5,
       TRY_CAST((body -> 'AN6')::VARCHAR AS DOUBLE) AS an6,
       TRY_CAST((body -> 'AN7')::VARCHAR AS DOUBLE) AS an7,
       TRY_CAST((body -> 'AN8')::VARCHAR AS DOUBLE) AS an8,
       TRY_CAST((body -> 'AN9')::VARCHAR AS DOUBLE) AS an9,
       TRY_CAST((body -> 'AN10')::VARCHAR AS DOUBLE) AS an10,
       TRY_CAST((body -> 'SPEED')::VARCHAR AS DOUBLE) AS speed,
       TRY_CAST((body -> 'TORQUE')::VARCHAR AS DOUBLE) AS torque,
       TRY_CAST((body -> 'OIL_TEMP')::VARCHAR AS DOUBLE) AS oil_temp
FROM payloads
WHERE turbine_id IS NOT NULL
