-- The rows of each layer per arrival date and shard.
-- with: payloads
WITH fates AS (
    SELECT (arrived_at AT TIME ZONE 'UTC')::DATE AS arrival_date, shard, id,
           (SELECT count(*) FROM turbine_status WHERE turbine_id = id) AS matches
    FROM (SELECT *, TRY_CAST((body -> 'ID')::VARCHAR AS DOUBLE) AS id FROM payloads)
)
SELECT arrival_date, shard,
       count(*) AS bronze_rows,
       count(*) - count(id) AS rejected_rows,
       count(id) AS silver_rows,
       count(id) FILTER (matches = 0) AS unmatched_rows,
       sum(greatest(matches - 1, 0))::BIGINT AS multiplied_rows,
       silver_rows + multiplied_rows AS gold_rows
FROM fates
GROUP BY arrival_date, shard
