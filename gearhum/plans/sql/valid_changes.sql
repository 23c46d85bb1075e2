-- The corrections that have a key and a known kind.
SELECT change_id, batch_no, change_kind,
       turbine_id::DOUBLE AS turbine_id, reading_ts AT TIME ZONE 'UTC' AS reading_ts,
       an3, an4, an5, an6, an7, an8, an9, an10, speed, status
FROM reading_corrections
WHERE turbine_id IS NOT NULL AND reading_ts IS NOT NULL AND change_kind IN ('upsert', 'delete')
