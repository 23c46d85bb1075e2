-- Exact statistics of each column of the learning table.
-- with: labelled
WITH numbers AS (
    SELECT column_name, IF(isfinite(cell), cell, NULL) AS value, 1 AS one
    FROM (SELECT COLUMNS(* EXCLUDE (reading_ts, status))::DOUBLE FROM labelled)
         UNPIVOT INCLUDE NULLS (
             cell FOR column_name IN (turbine_id, an3, an4, an5, an6, an7, an8, an9, an10, speed))
    UNION ALL
    SELECT unnest(['turbine_id', 'speed'] || ['an' || n FOR n IN range(3, 11)]), NULL, NULL
), commonest AS (
    SELECT status, count(*) AS copies FROM labelled WHERE status IS NOT NULL
    GROUP BY status ORDER BY copies DESC, status LIMIT 1
)
SELECT column_name, count(one) AS row_count, count(one) - count(value) AS missing_count,
       count(DISTINCT value) AS distinct_count, count(*) FILTER (value = 0) AS zero_count,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value,
       stddev_samp(value) AS stddev_value, median(value) AS median_value
FROM numbers GROUP BY column_name
UNION ALL BY NAME
SELECT 'reading_ts' AS column_name, count(*) AS row_count,
       count(*) - count(reading_ts) AS missing_count, count(DISTINCT reading_ts) AS distinct_count,
       min(reading_ts) AS first_ts, max(reading_ts) AS last_ts
FROM labelled
UNION ALL BY NAME
SELECT 'status' AS column_name, count(*) AS row_count,
       count(*) - count(status) AS missing_count, count(DISTINCT status) AS distinct_count,
       (SELECT status FROM commonest) AS top_value,
       coalesce((SELECT copies FROM commonest), 0) AS top_count
FROM labelled
