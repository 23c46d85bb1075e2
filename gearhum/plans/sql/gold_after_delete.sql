-- Gold without turbine 500.
-- with: gold
SELECT * FROM gold WHERE turbine_id <> 500
