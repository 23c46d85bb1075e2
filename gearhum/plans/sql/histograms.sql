-- Each feature's count in each of twenty bins.
-- with: feature_values
SELECT feature, bin_no, b.min_value, b.max_value, count(value) AS value_count
FROM (SELECT *, unnest(range(20))::INTEGER AS bin_no
      FROM (SELECT DISTINCT feature, min_value, max_value FROM feature_values)) b
LEFT JOIN feature_values USING (feature, bin_no)
GROUP BY ALL
