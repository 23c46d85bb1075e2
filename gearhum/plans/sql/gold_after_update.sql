-- Gold with turbine 300 marked as damaged.
-- with: gold
SELECT * REPLACE (IF(turbine_id = 300, 'damaged', status) AS status) FROM gold
