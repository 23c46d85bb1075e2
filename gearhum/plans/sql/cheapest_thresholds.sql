-- For each cost of a miss, the margin towards damage from which alarming costs the least.
-- with: outcomes
WITH tallies AS (
    SELECT IF(is_positive = (status = 'damaged'), margin, -margin) AS alarm_margin,
           count(*) FILTER (status = 'damaged') AS damaged,
           count(*) FILTER (status = 'healthy') AS healthy
    FROM outcomes WHERE is_production GROUP BY ALL
    UNION ALL
    SELECT NULL, 0, 0
), points AS (
    SELECT alarm_margin, (sum(damaged) OVER () - sum(damaged) OVER so_far)::BIGINT AS missed,
           (sum(healthy) OVER so_far)::BIGINT AS false_alarms
    FROM tallies WINDOW so_far AS (ORDER BY alarm_margin DESC NULLS FIRST)
)
SELECT *, miss_cost * missed + false_alarms AS total_cost
FROM (SELECT unnest([1, 2, 5, 10, 20, 50]) AS miss_cost, * FROM points)
QUALIFY row_number() OVER (
    PARTITION BY miss_cost ORDER BY total_cost, alarm_margin DESC NULLS FIRST) = 1
