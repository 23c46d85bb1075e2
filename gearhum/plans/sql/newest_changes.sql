-- Each reading's newest valid correction.
-- with: valid_changes
SELECT * EXCLUDE (change_id, batch_no)
FROM valid_changes
QUALIFY row_number() OVER (PARTITION BY turbine_id, reading_ts ORDER BY change_id DESC) = 1
