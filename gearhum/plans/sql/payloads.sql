-- Every record with its text, and with its body if that text is one JSON object.
SELECT sequence_no, shard, partition_key, arrived_at,
       decode(payload) AS record_value,
       CASE WHEN json_valid(record_value) AND regexp_matches(record_value, '^\s*\{')
            THEN record_value END::JSON AS body
FROM stream_records
