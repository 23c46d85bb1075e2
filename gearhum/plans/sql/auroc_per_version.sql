-- Each registered model's area under the ROC curve, from the rank sum of its positive rows.
-- with: outcomes
SELECT model_version, is_production,
       count(*) FILTER (is_positive) AS positive_count,
       count(*) FILTER (NOT is_positive) AS negative_count,
       (sum(mean_rank) FILTER (is_positive) - positive_count * (positive_count + 1) / 2)
           / nullif(positive_count * negative_count, 0) AS auroc
FROM (SELECT *, (rank() OVER by_margin + count(*) OVER by_margin) / 2 AS mean_rank
      FROM outcomes WINDOW by_margin AS (PARTITION BY model_version ORDER BY margin))
GROUP BY model_version, is_production
