-- The production model's precision, recall and F1 per label.
-- with: registered_models, confusion_counts
WITH labels AS (
    SELECT unnest([0, 1])::DOUBLE AS label, unnest(label_names) AS status
    FROM registered_models WHERE is_production
), counts AS (
    SELECT label, status,
           sum(row_count) FILTER (true_status = status)::BIGINT AS support,
           sum(row_count) FILTER (status_forecast = status) AS forecasts,
           sum(row_count) FILTER (true_status = status_forecast) AS hits
    FROM labels JOIN confusion_counts ON status IN (true_status, status_forecast)
    GROUP BY ALL
), scores AS (
    SELECT *, IF(hits = 0, 0, hits / forecasts) AS precision_score,
           IF(hits = 0, 0, hits / support) AS recall_score,
           IF(hits = 0, 0, 2 / (1 / precision_score + 1 / recall_score)) AS f1_score
    FROM counts
)
SELECT * EXCLUDE (forecasts, hits),
       sum(f1_score * support) OVER () / greatest(sum(support) OVER (), 1) AS weighted_f1,
       sum(hits) OVER () / greatest(sum(support) OVER (), 1) AS accuracy
FROM scores
