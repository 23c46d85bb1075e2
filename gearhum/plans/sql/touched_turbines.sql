-- The turbines whose counts the delete, the merge back and the update changed.
-- with: gold, gold_after_delete, gold_merged_back, gold_after_repairs
WITH versions AS (
    SELECT 0 AS n, turbine_id, status FROM gold
    UNION ALL SELECT 1, turbine_id, status FROM gold_after_delete
    UNION ALL SELECT 2, turbine_id, status FROM gold_merged_back
    UNION ALL SELECT 3, turbine_id, status FROM gold_after_repairs
)
SELECT step::BIGINT AS version_no, turbine_id, operation,
       count(*) FILTER (n < step) AS rows_before,
       count(*) FILTER (n = step) AS rows_after,
       count(*) FILTER (n < step AND status = 'damaged') AS damaged_before,
       count(*) FILTER (n = step AND status = 'damaged') AS damaged_after
FROM (VALUES (1, 'DELETE'), (2, 'MERGE'), (3, 'UPDATE')) steps(step, operation)
JOIN versions ON n IN (step - 1, step)
GROUP BY step, turbine_id, operation
HAVING rows_before != rows_after OR damaged_before != damaged_after
