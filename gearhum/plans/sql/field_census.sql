-- The keys and JSON types that occur in payloads.
-- with: payload_fields
SELECT field_name, json_type, count(*) AS record_count,
       min(arrived_at) AT TIME ZONE 'UTC' AS first_seen,
       max(arrived_at) AT TIME ZONE 'UTC' AS last_seen, is_declared
FROM payload_fields
GROUP BY ALL
