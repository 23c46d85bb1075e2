-- The distinct rows whose number of copies the merge of corrections changes.
-- with: gold, gold_after_merge
WITH copies AS (
    SELECT * EXCLUDE (is_new),
           count(*) FILTER (NOT is_new) AS copies_before, count(*) FILTER (is_new) AS copies_after
    FROM (SELECT *, false AS is_new FROM gold UNION ALL SELECT *, true FROM gold_after_merge)
    GROUP BY ALL
)
SELECT *, CASE WHEN sum(copies_before) OVER reading = 0 THEN 'insert'
               WHEN sum(copies_after) OVER reading = 0 THEN 'delete'
               ELSE 'update' END AS change_type
FROM copies
WINDOW reading AS (PARTITION BY turbine_id, reading_ts)
QUALIFY copies_before <> copies_after
