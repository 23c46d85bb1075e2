-- The status texts, numbered by frequency.
SELECT status, count(*) AS row_count,
       (row_number() OVER (ORDER BY count(*) DESC, status) - 1)::DOUBLE AS label
FROM labelled_readings
WHERE status IS NOT NULL
GROUP BY status
