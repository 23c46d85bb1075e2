-- Pearson's coefficient of each two features.
-- with: feature_values
WITH pairs AS (
    SELECT 'an' || x AS feature_x, 'an' || unnest(range(x + 1, 11)) AS feature_y
    FROM range(3, 10) sensors(x)
), found AS (
    SELECT x.feature AS feature_x, y.feature AS feature_y, count(*) AS row_count,
           nullif(corr(x.value, y.value), 'NaN'::DOUBLE) AS correlation
    FROM feature_values x JOIN feature_values y ON x.row_no = y.row_no AND x.sensor < y.sensor
    GROUP BY ALL
)
SELECT * REPLACE (coalesce(row_count, 0) AS row_count)
FROM pairs LEFT JOIN found USING (feature_x, feature_y)
