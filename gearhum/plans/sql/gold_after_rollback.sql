-- Gold with only the first batch of corrections merged.
-- with: gold_versions
SELECT * EXCLUDE (version_no)
FROM gold_versions
WHERE version_no = (SELECT least(count(*), 1) FROM reading_corrections)
