-- Every record as a numeric key and a text.
SELECT CASE WHEN regexp_full_match(trim(partition_key), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            THEN TRY_CAST(trim(partition_key) AS DOUBLE) END AS record_key,
       decode(payload) AS record_value
FROM stream_records
