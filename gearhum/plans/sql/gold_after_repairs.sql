-- Gold after the delete, the merge back and the update.
-- with: gold_merged_back
SELECT * REPLACE (IF(turbine_id = 300, 'damaged', status) AS status) FROM gold_merged_back
