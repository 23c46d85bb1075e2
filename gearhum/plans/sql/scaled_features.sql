-- The fully measured labelled rows, each feature divided by its standard deviation.
-- with: labelled
SELECT turbine_id, reading_ts, status,
       coalesce(COLUMNS('^an\d+$') / nullif(stddev_samp(COLUMNS('^an\d+$')) OVER (), 0), 0) AS "\0"
FROM labelled
WHERE isfinite(COLUMNS('^an\d+$'))
