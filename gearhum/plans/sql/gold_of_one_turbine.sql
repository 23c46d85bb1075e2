-- The rows of turbine 300.
-- with: gold
SELECT * FROM gold WHERE turbine_id = 300
