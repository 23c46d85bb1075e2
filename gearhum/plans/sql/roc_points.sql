-- Caught and false alarms from each of the production model's margins up.
-- with: outcomes
SELECT *, true_positives / nullif(max(true_positives) OVER (), 0) AS recall_score,
       false_positives / nullif(max(false_positives) OVER (), 0) AS false_alarm_rate,
       true_positives / (true_positives + false_positives) AS precision_score
FROM (SELECT DISTINCT dense_rank() OVER downward AS point_no, margin,
             count(*) FILTER (is_positive) OVER downward AS true_positives,
             count(*) FILTER (NOT is_positive) OVER downward AS false_positives
      FROM outcomes WHERE is_production WINDOW downward AS (ORDER BY margin DESC))
