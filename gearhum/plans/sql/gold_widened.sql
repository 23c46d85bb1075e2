-- Gold with two more columns, filled for the later records only.
-- with: arrivals
SELECT * EXCLUDE (is_early)
         REPLACE (IF(is_early, NULL, torque) AS torque, IF(is_early, NULL, oil_temp) AS oil_temp)
FROM arrivals
