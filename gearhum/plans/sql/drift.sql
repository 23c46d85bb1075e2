-- The population stability index of each day's live features against the labelled ones.
-- with: readings, histograms
WITH live AS (
    SELECT (arrived_at AT TIME ZONE 'UTC')::DATE AS arrival_date, feature, value
    FROM readings UNPIVOT (value FOR feature IN (an3, an4, an5, an6, an7, an8, an9, an10))
    WHERE isfinite(value)
), counts AS (
    SELECT arrival_date, feature, bin_no, h.value_count AS baseline, count(*) AS value_count,
           count(*) FILTER (bin_no = CASE
               WHEN value <= min_value THEN 0 WHEN value >= max_value THEN 19
               ELSE least(19, floor((value - min_value) / (max_value - min_value) * 20))
           END) AS in_bin
    FROM live JOIN histograms h USING (feature)
    GROUP BY ALL
), shares AS (
    SELECT *, (in_bin + 1) / (value_count + 20) AS live_share,
           (baseline + 1) / sum(baseline + 1) OVER (PARTITION BY arrival_date, feature)
               AS base_share
    FROM counts
)
SELECT arrival_date, feature, value_count,
       sum((live_share - base_share) * ln(live_share / base_share)) AS psi
FROM shares
GROUP BY ALL
