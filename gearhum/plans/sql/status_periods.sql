-- Each longest run of a turbine's reports with one status.
-- with: complete_reports
WITH counting AS (
    SELECT turbine_id, reported_at, arg_max(status, update_id) AS status
    FROM complete_reports GROUP BY ALL
), marked AS (
    SELECT *, status IS DISTINCT FROM lag(status) OVER in_time AS is_change
    FROM counting WINDOW in_time AS (PARTITION BY turbine_id ORDER BY reported_at)
), numbered AS (
    SELECT *, count(*) FILTER (is_change) OVER (PARTITION BY turbine_id ORDER BY reported_at) AS run
    FROM marked
)
SELECT turbine_id, min(reported_at) AS valid_from,
       lead(min(reported_at)) OVER (PARTITION BY turbine_id ORDER BY run) AS valid_to,
       status, count(*) AS report_count
FROM numbered
GROUP BY turbine_id, run, status
