-- Gold without the turbines of which more than a quarter of the rows lack a feature.
-- with: gold
SELECT * FROM gold
QUALIFY 4 * count(*) FILTER (isfinite(an3 + an4 + an5 + an6 + an7 + an8 + an9 + an10) IS NOT TRUE)
            OVER (PARTITION BY turbine_id)
        <= count(*) OVER (PARTITION BY turbine_id)
