-- The payload values of unknown keys, and the unreadable ones.
-- with: payload_fields
SELECT sequence_no, field_name, IF(is_declared, 'bad_value', 'unknown_field') AS reason,
       IF(json_type = 'string', value ->> '$', NULL) AS text_value,
       coalesce(value::VARCHAR, 'null') AS json_value
FROM payload_fields
WHERE NOT is_declared OR verdict = 'bad'
