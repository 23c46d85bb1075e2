import math
import random
from dataclasses import replace

import pytest

from gearhum.learning.model import Node, Tree
from gearhum.learning.scoring import predicts_positive, register_sql_function, score
from gearhum.schemas import DAMAGED, FEATURES, HEALTHY
from tests.building import (
    INFINITY,
    NAN,
    make_df,
    make_random_model,
    make_stump_model,
    make_usable_examples,
)
from tests.by_hand import predict_label, compute_margin
from tests.comparing import assert_same_rows, to_sorted_rows

FEATURE_SCHEMA = ", ".join(f"{name} double" for name in FEATURES)
INVALID_FEATURE_ROWS = [
    (*[1.0] * 7, invalid_value) for invalid_value in (None, NAN, -INFINITY)
]


def make_an3_features(spark, values):
    return make_df(spark, FEATURE_SCHEMA, [(value, *[0.0] * 7) for value in values])


@pytest.mark.parametrize("label_names", [(HEALTHY, DAMAGED), (DAMAGED, HEALTHY)])
def test_scores_match_reference_tree_traversal(spark, label_names):
    model = make_random_model(1, label_names)
    vectors = [features for features, _ in make_usable_examples(100)]
    damage_sign = 1 if label_names[1] == DAMAGED else -1

    def compute_expected(features):
        margin = compute_margin(model, features)
        probability = 1 / (1 + math.exp(-2 * damage_sign * margin))
        return margin, float(margin > 0), predict_label(model, features), probability

    scored_df = score(
        make_df(spark, FEATURE_SCHEMA, vectors + INVALID_FEATURE_ROWS), model
    )
    assert_same_rows(
        scored_df.select(
            "margin", "prediction", "status_forecast", "damage_probability"
        ),
        [*map(compute_expected, vectors), *[(None,) * 4] * len(INVALID_FEATURE_ROWS)],
    )


def test_split_boundary_predictions_match_scaled_comparison(spark):
    rng = random.Random(2)
    splits = [(rng.uniform(-5, 5), rng.uniform(0.1, 9)) for _ in range(12)]
    splits += [(0.0, 1000.0), (-0.0, 0.5), (1e308, 10.0)]
    values = [
        math.nextafter(min(threshold * scale, 1e308), direction, steps=steps)
        for threshold, scale in splits
        for direction in (-INFINITY, INFINITY)
        for steps in (0, 1, 2, 50)
    ]
    predictions_df = make_an3_features(spark, values).select(
        "an3",
        *(
            predicts_positive(make_stump_model(*split)).alias(f"d{n}")
            for n, split in enumerate(splits)
        ),
    )
    for value, *actual in predictions_df.collect():
        assert actual == [value / scale > threshold for threshold, scale in splits]


def test_margin_rounded_to_zero_predicts_label_zero(spark):
    nodes = (
        Node(0, 0.0, 1, 2),
        Node(leaf_value=math.nextafter(5e-10, 0)),
        Node(leaf_value=5e-10),
    )
    scored_df = score(
        make_an3_features(spark, [-1, 1]),
        replace(make_stump_model(), trees=(Tree(1.0, nodes),)),
    )
    assert to_sorted_rows(scored_df.select("margin", "prediction")) == [
        (0, 0),
        (1e-9, 1),
    ]


def test_sql_function_supports_max_depth_model_on_any_table(spark):
    nodes = []
    for depth in range(30):
        nodes += [
            Node(0, depth, 2 * depth + 1, 2 * depth + 2),
            Node(leaf_value=(-1.0) ** depth),
        ]
    model = replace(
        make_stump_model(), trees=(Tree(1.0, (*nodes, Node(leaf_value=1.0))),)
    )
    register_sql_function(spark, model, "is_even")
    scored_df = spark.sql(
        f"SELECT an3, is_even(struct({', '.join(FEATURES)})) FROM {{rows}}",
        rows=make_an3_features(spark, [None, *range(31)]),
    )
    assert_same_rows(scored_df, [(None, None), *((n, 1 - n % 2) for n in range(31))])
