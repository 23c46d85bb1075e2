-- Neighbouring readings of a turbine that are more than a day apart.
-- with: silver
SELECT *, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds
FROM (SELECT turbine_id,
             lag(reading_ts) OVER (PARTITION BY turbine_id ORDER BY reading_ts) AS gap_start,
             reading_ts AS gap_end
      FROM silver WHERE reading_ts IS NOT NULL)
WHERE gap_seconds > 86400
