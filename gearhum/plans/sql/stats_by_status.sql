-- Mean, deviation and quartiles per status and feature.
-- with: feature_values
SELECT status, feature, count(*) AS value_count, avg(value) AS mean_value,
       stddev_samp(value) AS stddev_value, quantile_cont(value, 0.25) AS p25,
       quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75
FROM feature_values
GROUP BY ALL
