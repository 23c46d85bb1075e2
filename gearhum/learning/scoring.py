"""Model scoring by compiling the trees into a single SQL expression.

Scoring is an ordinary projection: it needs no shuffle or Python worker, and works the same way
in batch queries, streaming queries and SQL functions.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gearhum.functions.numbers import double_sql, is_finite_sql
from gearhum.learning.model import Tree, TreeEnsemble
from gearhum.schemas import DAMAGED, FEATURES

# Round margins so that floating-point error in the sum does not affect ties.
MARGIN_DECIMALS = 9
# Smallest sum that rounds to a positive margin. Comparing against it avoids expensive rounding.
_MIN_POSITIVE_SUM = f"5e-{MARGIN_DECIMALS + 1}D"


def margin(model: TreeEnsemble, features: Sequence[str] = FEATURES) -> Column:
    """Return the margin for eight feature SQL expressions, or null unless all are finite."""
    return F.round(F.expr(_raw_margin_sql(model, features)), MARGIN_DECIMALS)


def predicts_positive(
    model: TreeEnsemble, features: Sequence[str] = FEATURES
) -> Column:
    """Return whether the rounded margin is above 0, meaning the model predicts label 1."""
    return F.expr(f"{_raw_margin_sql(model, features)} >= {_MIN_POSITIVE_SUM}")


def tree_outputs(model: TreeEnsemble) -> Column:
    """Return an array of each tree's contribution to the margin."""
    return F.expr(
        _if_all_finite_sql(
            FEATURES, f"array({', '.join(_tree_outputs_sql(model, FEATURES))})"
        )
    )


def leaf_indices(model: TreeEnsemble) -> Column:
    """Return an array with the node index of the leaf that a row reaches in each tree."""
    leaf_exprs = (
        _tree_to_sql(tree, FEATURES, model.scales, give_position=True)
        for tree in model.trees
    )
    return F.expr(_if_all_finite_sql(FEATURES, f"array({', '.join(leaf_exprs)})"))


def score(df: DataFrame, model: TreeEnsemble) -> DataFrame:
    """Add all model output columns. They are null unless every feature is finite.

    ``prediction`` is the predicted label, 0.0 or 1.0, and ``status_forecast`` is its name.
    ``probability`` is the probability of label 1, and ``damage_probability`` that of 'damaged'.
    """
    margin_sql = f"round(_sum, {MARGIN_DECIMALS})"
    is_positive = F.expr(f"_sum >= {_MIN_POSITIVE_SUM}")
    probability = f"1 / (1 + exp(-2 * {margin_sql}))"
    damage_probability = (
        probability if model.label_names[1] == DAMAGED else f"1 - {probability}"
    )
    raw_margin_df = df.withColumn("_sum", F.expr(_raw_margin_sql(model, FEATURES)))
    return raw_margin_df.withColumns(
        {
            "margin": F.expr(margin_sql),
            "prediction": is_positive.cast("double"),
            "status_forecast": predicted_label(model, is_positive),
            "probability": F.expr(probability),
            "damage_probability": F.expr(damage_probability),
        }
    ).drop("_sum")


def predicted_label(model: TreeEnsemble, is_positive: Column) -> Column:
    """Return the name of label 1 if ``is_positive`` is true, or of label 0 if it is false."""
    return F.get(F.lit(list(model.label_names)), is_positive.cast("int"))


def prediction(model: TreeEnsemble, struct_col: str) -> Column:
    """Return the predicted label (0.0 or 1.0) for a struct column, resolving features by name."""
    return predicts_positive(
        model, [f"{struct_col}.{feature}" for feature in FEATURES]
    ).cast("double")


def register_sql_function(
    spark: SparkSession, model: TreeEnsemble, name: str = "predict"
) -> None:
    """Register a temporary SQL prediction function, called as ``name(struct(an3, ..., an10))``.

    The struct must have exactly these fields in this order, because Spark matches struct fields by
    position in SQL functions. :func:`register_row_function` adds a variant that matches by name.
    """
    fields = ", ".join(f"{feature}: double" for feature in FEATURES)
    raw_margin = _raw_margin_sql(model, [f"features.{feature}" for feature in FEATURES])
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION `{name}`(features struct<{fields}>) "
        f"RETURNS double RETURN double({raw_margin} >= {_MIN_POSITIVE_SUM})"
    )


def register_row_function(spark: SparkSession, name: str = "predict") -> None:
    """Register ``name_row(to_variant_object(struct(*)))``, wrapping the SQL function ``name``.

    The wrapper resolves features by lower-case name, ignoring field order and extra fields.
    """
    feature_args = ", ".join(
        f"variant_get(fields, '$.{feature}', 'double')" for feature in FEATURES
    )
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION `{name}_row`(fields variant) "
        f"RETURNS double RETURN `{name}`(struct({feature_args}))"
    )


def _raw_margin_sql(model: TreeEnsemble, features: Sequence[str]) -> str:
    return _if_all_finite_sql(
        features, " + ".join(_tree_outputs_sql(model, features)) or "0D"
    )


def _if_all_finite_sql(features: Sequence[str], value_sql: str) -> str:
    """Build SQL that evaluates to ``value_sql`` if all features are finite, otherwise null.

    Using ``forall`` also disables whole-stage code generation for the projection, which would put
    all trees in one method too large for the JVM to compile. Spark splits them into small methods
    instead, so a 1,000-node model scores four times as fast.
    """
    return f"IF(forall(array({', '.join(features)}), x -> {is_finite_sql('x')}), {value_sql}, NULL)"


def _tree_outputs_sql(model: TreeEnsemble, features: Sequence[str]) -> list[str]:
    return [
        f"{double_sql(tree.weight)} * {_tree_to_sql(tree, features, model.scales)}"
        for tree in model.trees
    ]


def _tree_to_sql(
    tree: Tree,
    features: Sequence[str],
    scales: Sequence[float],
    give_position: bool = False,
) -> str:
    def node_to_sql(node_index: int) -> str:
        node = tree.nodes[node_index]
        if node.is_leaf:
            return str(node_index) if give_position else double_sql(node.leaf_value)
        condition = _split_condition_sql(
            features[node.feature], scales[node.feature], node.threshold
        )
        return f"IF({condition}, {node_to_sql(node.left_node)}, {node_to_sql(node.right_node)})"

    return node_to_sql(0)


def _split_condition_sql(feature: str, scale: float, threshold: float) -> str:
    """Build SQL for ``feature / scale <= threshold``, avoiding per-row division where possible.

    ``threshold * scale`` may have a rounding error, so the adjacent floats are searched for the
    largest value that satisfies the condition.
    """
    lower_bound = math.nextafter(threshold * scale, -math.inf, steps=2)
    candidates = [
        math.nextafter(lower_bound, math.inf, steps=steps) for steps in range(6)
    ]
    valid_candidates = [value for value in candidates if value / scale <= threshold]
    if 0 < len(valid_candidates) < len(candidates):
        return f"{feature} <= {double_sql(valid_candidates[-1])}"
    return f"{feature} / {double_sql(scale)} <= {double_sql(threshold)}"
