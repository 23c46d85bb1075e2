-- The rows of gold as version 0 and after each batch of corrections.
-- A reading keeps its number of copies until it is first deleted; inserted again, it has one.
-- with: gold, valid_changes
WITH versions AS (
    SELECT 0::BIGINT AS version_no, NULL AS last_batch
    UNION
    SELECT dense_rank() OVER (ORDER BY batch_no), batch_no FROM reading_corrections
), applied AS (
    SELECT * FROM valid_changes
    QUALIFY row_number() OVER (
        PARTITION BY batch_no, turbine_id, reading_ts ORDER BY change_id DESC) = 1
), outcomes AS (
    SELECT version_no, applied.* EXCLUDE (change_id, batch_no),
           bool_or(change_kind = 'delete') OVER (PARTITION BY version_no, turbine_id, reading_ts)
               AS was_deleted
    FROM versions JOIN applied ON batch_no <= last_batch
    QUALIFY row_number() OVER (
        PARTITION BY version_no, turbine_id, reading_ts ORDER BY batch_no DESC) = 1
)
SELECT * FROM (SELECT unnest((SELECT list(version_no) FROM versions)) AS version_no, * FROM gold)
ANTI JOIN outcomes USING (version_no, turbine_id, reading_ts)
UNION ALL
SELECT o.* EXCLUDE (change_kind, was_deleted)
FROM outcomes o LEFT JOIN gold g
  ON o.turbine_id = g.turbine_id AND IF(o.was_deleted, NULL, o.reading_ts) = g.reading_ts
WHERE change_kind = 'upsert'
