-- The records that give no reading, with the reason.
-- with: payloads
SELECT sequence_no, partition_key, arrived_at AT TIME ZONE 'UTC' AS arrived_at, record_value,
       CASE WHEN regexp_full_match(coalesce(record_value, ''), '[ \t\r\n]*') THEN 'empty'
            WHEN body IS NULL THEN 'malformed'
            WHEN (body ->> 'ID') IS NULL THEN 'missing_id'
            ELSE 'bad_id' END AS reason
FROM payloads
WHERE TRY_CAST((body -> 'ID')::VARCHAR AS DOUBLE) IS NULL
