-- Each registered model's margin for every finite feature vector that occurs in any table.
-- with: registered_models, readings
WITH RECURSIVE vectors AS (
    SELECT DISTINCT [an3, an4, an5, an6, an7, an8, an9, an10] AS features
    FROM (SELECT COLUMNS('^an\d+$') FROM labelled_readings
          UNION ALL SELECT COLUMNS('^an\d+$') FROM readings
          UNION ALL SELECT COLUMNS('^an\d+$') FROM reading_corrections)
    WHERE isfinite(COLUMNS(*))
), nodes AS (
    SELECT model_version, tree_no, node_no, weight, node.*, scales[node.feature + 1] AS scale
    FROM (SELECT model_version, scales, tree_no, tree.weight,
                 unnest(range(len(tree.nodes))) AS node_no, unnest(tree.nodes) AS node
          FROM (SELECT model_version, scales,
                       unnest(range(len(trees))) AS tree_no, unnest(trees) AS tree
                FROM registered_models))
), walk AS (
    SELECT features, unnest((SELECT list({'model_version': model_version, 'tree_no': tree_no,
                                          'node_no': node_no})
                             FROM nodes WHERE node_no = 0), recursive := true)
    FROM vectors
    UNION ALL
    SELECT features, model_version, tree_no,
           IF(features[feature + 1] / scale <= threshold, left_node, right_node)
    FROM walk JOIN nodes USING (model_version, tree_no, node_no)
    WHERE feature IS NOT NULL
), sums AS (
    SELECT model_version, features, round(sum(weight * leaf_value), 9) AS margin
    FROM walk JOIN nodes USING (model_version, tree_no, node_no)
    WHERE feature IS NULL
    GROUP BY ALL
)
SELECT sums.*, is_production, label_names[2] AS positive_status,
       label_names[IF(margin > 0, 2, 1)] AS status_forecast
FROM sums JOIN registered_models USING (model_version)
