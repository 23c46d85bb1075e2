-- The rows in each cell of each two features' grid of bins.
-- with: feature_values
SELECT x.feature AS feature_x, y.feature AS feature_y, x.bin_no AS bin_x, y.bin_no AS bin_y,
       count(*) AS row_count
FROM feature_values x JOIN feature_values y ON x.row_no = y.row_no AND x.sensor < y.sensor
GROUP BY ALL
