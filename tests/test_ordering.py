import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from gearhum.operators.ordering import (
    deduplicate_by_rank,
    with_global_row_number,
    running,
)
from gearhum.operators.quantiles import describe_values
from gearhum.operators.sketches import sketch_values
from tests.building import make_df
from tests.comparing import assert_same_rows, to_sorted_rows


def test_deduplicate_keeps_entire_top_ranked_row(spark):
    df = make_df(
        spark, "key int, rank int, value int", [(1, 1, 5), (1, 2, None), (None, 1, 7)]
    )
    assert_same_rows(
        deduplicate_by_rank(df, ["key"], "rank"), [(1, 2, None), (None, 1, 7)]
    )


def test_running_aggregates_match_window_functions(spark, as_if_large):
    df = spark.range(3000).selectExpr(
        "id", "IF(id % 2 = 0, NULL, id % 7) AS key", "pmod(hash(id), 100) AS value"
    )
    window = Window.partitionBy("key").orderBy("id")
    assert_same_rows(
        running(df, ["id"], ["key"], sums={"total": "value"}, maxima={"peak": "value"}),
        df.select("*", F.sum("value").over(window), F.max("value").over(window)),
    )


def test_global_row_numbers_are_consecutive_when_all_rows_tie(spark, as_if_large):
    df = spark.range(0, 500, numPartitions=6).selectExpr("1 AS value")
    assert to_sorted_rows(with_global_row_number(df, ["value"], "n").select("n")) == [
        (n,) for n in range(1, 501)
    ]


def test_global_row_number_handles_empty_input(spark):
    assert with_global_row_number(
        make_df(spark, "value int", []), ["value"], "n"
    ).isEmpty()


def test_quantiles_are_exact_for_large_tied_and_small_groups(spark, as_if_large):
    values_df = spark.range(60_003).selectExpr(
        """CASE WHEN id < 40000 THEN 'spread' WHEN id < 60000 THEN 'tied'
                WHEN id = 60000 THEN 'single' END AS name""",
        "IF(name = 'tied', id % 2, hash(id) / 1000) AS value",
    )
    probabilities = {
        "least": 0.0,
        "p25": 0.25,
        "p50": 0.5,
        "p999": 0.999,
        "greatest": 1.0,
    }
    rows = values_df.collect()
    expected = [
        (
            name,
            *np.quantile(
                [v for n, v in rows if n == name], list(probabilities.values())
            ),
        )
        for name in ("spread", "tied", "single", None)
    ]
    stats_df = describe_values(values_df, ["name"], probabilities)
    assert_same_rows(stats_df.select("name", *probabilities), expected)
    narrow_margin_stats_df = describe_values(
        values_df, ["name"], probabilities, rank_margin=1e-5
    )
    assert_same_rows(narrow_margin_stats_df.select("name", *probabilities), expected)


def test_two_stage_sketch_merge_preserves_exact_moments(spark):
    offset, size = 10**12, 100_000
    values_df = spark.range(-20_000, size, numPartitions=24).selectExpr(
        "'all' AS name", f"IF(id < 0, NULL, id + {offset}) AS value"
    )
    stats = sketch_values(values_df, ["name"], [0.5], sketches_per_merge=4).first()
    assert (stats.value_count, stats.min_value) == (size, offset)
    assert stats.mean_value - offset == pytest.approx((size - 1) / 2)
    assert stats.stddev_value == pytest.approx(np.arange(size).std(ddof=1))
    assert stats.quantiles[0] - offset == pytest.approx(size / 2, abs=size / 1000)
    assert stats.approx_distinct == pytest.approx(size, rel=0.05)
