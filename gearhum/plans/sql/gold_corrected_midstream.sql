-- Gold with the delete and the update applied to the early records only.
-- with: arrivals
SELECT * EXCLUDE (torque, oil_temp, is_early)
         REPLACE (IF(is_early AND turbine_id = 300, 'damaged', status) AS status)
FROM arrivals
WHERE NOT (is_early AND turbine_id = 500)
