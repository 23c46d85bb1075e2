-- Each finite feature value of the labelled rows, with its row's number and its bin.
SELECT *, substr(feature, 3)::INTEGER AS sensor,
       min(value) OVER (PARTITION BY feature) AS min_value,
       max(value) OVER (PARTITION BY feature) AS max_value,
       IF(min_value = max_value, 0,
          least(floor((value - min_value) / (max_value - min_value) * 20), 19))::INTEGER AS bin_no
FROM (SELECT row_number() OVER () AS row_no, status, COLUMNS('^an\d+$') FROM labelled_readings)
     UNPIVOT (value FOR feature IN (an3, an4, an5, an6, an7, an8, an9, an10))
WHERE isfinite(value)
