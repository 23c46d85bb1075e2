-- Each turbine's rows before the delete, after it and after the merge back.
-- with: gold, gold_after_delete, gold_merged_back
SELECT turbine_id,
       count(*) AS rows_before,
       (SELECT count(*) FROM gold_after_delete d WHERE d.turbine_id = g.turbine_id)
           AS rows_after_delete,
       (SELECT count(*) FROM gold_merged_back m WHERE m.turbine_id = g.turbine_id)
           AS rows_after_restore
FROM gold g
GROUP BY turbine_id
