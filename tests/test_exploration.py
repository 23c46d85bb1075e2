import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from gearhum.functions.clock import SECONDS_PER_DAY
from gearhum.learning.anomalies import HealthyBaseline, flag_anomalies
from gearhum.learning.features import FeatureScaler, index_labels
from gearhum.operators import distributions, sampling
from gearhum.operators.profiling import profile_table, sketch_numeric_columns
from gearhum.operators.timeseries import estimate_arrival_lag, find_gaps
from gearhum.schemas import FEATURES, HEALTHY
from gearhum.storage.versioned import VersionedTable
from tests.building import INFINITY, NAN, at, make_df, labelled, make_usable_examples
from tests.by_hand import is_near_quantile
from tests.comparing import assert_same_rows, to_sorted_rows

FEATURE_SCHEMA = ", ".join(f"{name} double" for name in FEATURES)
MIXED_SCHEMA = "`a.number` double, nothing double, time timestamp, text string"


@pytest.fixture
def degenerate(spark):
    """Return features where an3 increases, an4 decreases, an5 is constant, an6 has one finite value, the rest none."""
    rows = [
        (n, -2.0 * n, 0.1, NAN if n else 1.0, None, NAN, INFINITY, None)
        for n in range(21)
    ]
    return make_df(spark, FEATURE_SCHEMA, rows)


def test_profile_handles_mixed_types_and_special_values(spark):
    rows = [
        (0.0, None, at(2), "b"),
        (-0.0, NAN, None, "b"),
        (2.0, INFINITY, at(1), ""),
        (6.0, None, at(1), ""),
        (NAN, None, None, None),
    ]
    assert_same_rows(
        profile_table(make_df(spark, MIXED_SCHEMA, rows)),
        [
            ("a.number", 5, 1, 3, 2, 0.0, 6.0, 2.0, 8**0.5, 1.0, *[None] * 4),
            ("nothing", 5, 5, 0, 0, *[None] * 9),
            ("time", 5, 2, 2, *[None] * 6, at(1), at(2), None, None),
            ("text", 5, 1, 2, *[None] * 8, "", 2),
        ],
    )


def test_empty_table_profile_has_one_row_per_column(spark):
    empty_df = make_df(spark, MIXED_SCHEMA, [])
    assert (
        to_sorted_rows(profile_table(empty_df).select("row_count", "distinct_count"))
        == [(0, 0)] * 4
    )
    assert to_sorted_rows(sketch_numeric_columns(empty_df)) == [
        (name, 0, None, None, 0, None, None, None) for name in ("a.number", "nothing")
    ]


def test_sketches_stay_accurate_when_merged_across_partitions(spark):
    rng = random.Random(4)
    values = [rng.gauss(0, 1) for _ in range(60_000)] + [7.0] * 30_000
    df = make_df(
        spark, "value double", zip([*values, None, NAN, INFINITY])
    ).repartition(16)
    _, count, min_value, max_value, approx_distinct, *quantiles = (
        sketch_numeric_columns(df).first()
    )
    assert (count, min_value, max_value) == (len(values), min(values), max(values))
    assert approx_distinct == pytest.approx(60_001, rel=0.05)
    assert all(map(is_near_quantile, quantiles, [values] * 3, (0.01, 0.5, 0.99)))


def test_arrival_lag_rounds_down_and_includes_clock_skew(spark):
    lags_ms = [n * n for n in range(500)] + [
        -365 * SECONDS_PER_DAY * 1000,
        -1,
        8000 * SECONDS_PER_DAY * 1000,
    ]
    rows = [(at(0), "s", at(-(lag + 0.5) / 1000)) for lag in lags_ms] + [
        (at(0), "s", None)
    ]
    readings_df = make_df(
        spark, "arrived_at timestamp, shard string, reading_ts timestamp", rows
    )
    arrival_date, _, count, max_lag, *percentiles = estimate_arrival_lag(
        readings_df
    ).first()
    assert (arrival_date, count, max_lag) == (at(0).date(), len(lags_ms), max(lags_ms))
    assert all(map(is_near_quantile, percentiles, [lags_ms] * 3, (0.5, 0.95, 0.99)))


def test_histograms_handle_degenerate_features(degenerate):
    bins = to_sorted_rows(
        distributions.compute_histograms(degenerate).select(
            "feature", "bin_no", "value_count"
        )
    )
    counts = {
        name: [count for feature, _, count in bins if feature == name]
        for name in FEATURES
    }
    assert counts["an3"] == counts["an4"] == [1] * 19 + [2]
    assert counts["an5"] == [21] + [0] * 19
    assert counts["an7"] == counts["an8"] == counts["an9"] == []


def test_drift_is_detected_when_constant_feature_increases(degenerate):
    live_df = degenerate.withColumns(
        {"arrived_at": F.lit(at(0)), "an5": F.col("an5") + 1}
    )
    psi = dict(
        to_sorted_rows(
            distributions.compute_daily_drift(live_df, degenerate).select(
                "feature", "psi"
            )
        )
    )
    assert psi == {
        "an3": 0,
        "an4": 0,
        "an5": pytest.approx(42 / 41 * np.log(22)),
        "an6": 0,
    }


def test_correlation_is_null_when_undefined(degenerate):
    correlations = {
        (x, y): stats
        for x, y, *stats in to_sorted_rows(
            distributions.compute_correlations(degenerate)
        )
    }
    assert len(correlations) == 28
    assert correlations["an3", "an4"] == [21, pytest.approx(-1)]
    assert correlations["an3", "an5"] == [21, None]
    assert correlations["an3", "an6"] == [1, None]
    assert correlations["an9", "an10"] == [0, None]


def test_interval_of_exactly_one_day_is_not_a_gap(spark):
    offsets = [0, 0, SECONDS_PER_DAY, 2 * SECONDS_PER_DAY + 0.5, None]
    df = make_df(
        spark, "turbine_id double, reading_ts timestamp", [(1, at(t)) for t in offsets]
    )
    assert_same_rows(
        find_gaps(df),
        [
            (
                1.0,
                at(SECONDS_PER_DAY),
                at(2 * SECONDS_PER_DAY + 0.5),
                SECONDS_PER_DAY + 0.5,
            )
        ],
    )


def test_reloaded_scaler_applies_fitted_scales_to_new_data(spark, folder):
    train_df = make_df(
        spark, FEATURE_SCHEMA, [(value, *[0.1] * 7) for value in (0.0, 2.0, 4.0, NAN)]
    )
    FeatureScaler.fit(train_df).save(VersionedTable(folder))
    scaler = FeatureScaler.load(VersionedTable(folder))
    assert to_sorted_rows(
        scaler.transform(make_df(spark, FEATURE_SCHEMA, [[6.0] * 8]))
    ) == [(3, *[0] * 7)]


def test_index_labels_breaks_frequency_ties_by_code_point(spark):
    df = make_df(
        spark, "status string", [("é",), ("a",), ("B",), ("z",), ("z",), (None,)]
    )
    assert_same_rows(
        index_labels(df), [("z", 2, 0), ("B", 1, 1), ("a", 1, 2), ("é", 1, 3)]
    )


def test_sample_and_split_are_independent_of_partitioning(spark):
    df = labelled(spark, 300)
    repartitioned_df = df.repartition(5, "an7")
    sample_df = sampling.repeatable_sample(df, 50)
    assert sample_df.count() == 50 and sample_df.exceptAll(df).isEmpty()
    assert_same_rows(sample_df, sampling.repeatable_sample(repartitioned_df, 50))
    assert_same_rows(sampling.split_rows(df), sampling.split_rows(repartitioned_df))
    assert_same_rows(sampling.split_rows(df).select(*df.columns), df)


def test_split_proportions_hold_with_duplicate_rows(spark):
    split_df = sampling.split_rows(
        spark.range(250_001).selectExpr("greatest(id - 230000, 0) AS id")
    )
    counts_df = split_df.groupBy("split_name", sampling.fold_no()).count()
    counts = Counter({(name, fold): count for name, fold, count in counts_df.collect()})
    assert counts.total() == 250_001
    assert counts["test", 0] + counts["test", 1] == pytest.approx(25_000, abs=1000)
    assert counts["train", 0] == pytest.approx(counts["train", 1], abs=2800)


def test_anomaly_score_is_the_squared_mahalanobis_distance(spark):
    healthy_features = np.array(
        [values for values, status in make_usable_examples(200) if status == HEALTHY]
    )
    inv_cov = np.linalg.inv(np.cov(healthy_features.T))
    test_points = [(0.0,) * 8, (9.0,) * 8]
    distances = [
        delta @ inv_cov @ delta for delta in test_points - healthy_features.mean(axis=0)
    ]
    flagged_df = flag_anomalies(
        make_df(spark, FEATURE_SCHEMA, [*test_points, (NAN,) * 8]),
        HealthyBaseline.fit(labelled(spark, 200)),
    )
    assert_same_rows(
        flagged_df.select("anomaly_score", "is_anomaly"),
        [(distances[0], False), (distances[1], True), (None, None)],
    )


@pytest.mark.parametrize("an4", ["0.1D", "2 * an3 - an5", "double(NULL)"])
def test_baseline_is_none_without_invertible_covariance(spark, an4):
    df = labelled(spark, 100).selectExpr("* EXCEPT (an4)", f"{an4} AS an4")
    assert HealthyBaseline.fit(df) is None
