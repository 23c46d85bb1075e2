import math
from statistics import fmean

import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from gearhum.learning import experiments, training
from gearhum.learning.features import usable_rows
from gearhum.learning.registry import PRODUCTION
from gearhum.learning.scoring import register_row_function, register_sql_function, score
from gearhum.learning.training import (
    DepthScore,
    TrainingSet,
    select_best_depth,
    build_classifier,
)
from gearhum.operators import table_changes
from gearhum.operators.sampling import split_rows
from gearhum.schemas import DAMAGED, HEALTHY, LABELLED_SCHEMA
from gearhum.workspace import Workspace
from tests.building import at, make_df, labelled, make_stump_model
from tests.by_hand import compute_auroc
from tests.comparing import assert_same_rows, to_sorted_rows


@pytest.fixture
def rows(spark):
    return labelled(spark, 600)


@pytest.fixture
def runs(folder):
    return Workspace(folder).runs


def test_fitted_model_scores_match_spark_ml(rows):
    training_set = TrainingSet(usable_rows(rows))
    spark_ml_df = (
        build_classifier(4, 2)
        .fit(training_set.examples)
        .transform(training_set.examples)
    )
    assert_same_rows(
        score(usable_rows(rows), training_set.fit(4, 2)).select("probability"),
        spark_ml_df.select(vector_to_array("probability")[1]),
    )


def test_scores_are_independent_of_training_data_partitioning(rows):
    input_dfs = (usable_rows(rows), usable_rows(rows).repartition(7, "an9"))
    original_model, repartitioned_model = (
        TrainingSet(df).fit(3, 2) for df in input_dfs
    )
    assert_same_rows(score(rows, original_model), score(rows, repartitioned_model))


def test_label_zero_is_majority_class_or_damaged_on_tie(rows):
    usable_df = usable_rows(rows)
    balanced_df = usable_df.withColumn("status", F.explode(F.lit([HEALTHY, DAMAGED])))
    assert TrainingSet(usable_df).label_names == (HEALTHY, DAMAGED)
    assert TrainingSet(balanced_df).label_names == (DAMAGED, HEALTHY)
    with pytest.raises(ValueError, match="no usable rows"):
        TrainingSet(usable_df.limit(0))


def test_select_best_depth_prefers_smallest_on_tie():
    scores = [
        DepthScore(10, (0.75, 0.25)),
        DepthScore(4, (0.5, 0.5)),
        DepthScore(3, (0.5, 0.25)),
    ]
    assert select_best_depth(scores) == 4


def test_logged_metrics_match_saved_model_on_test_split(rows, runs):
    run, split_df = experiments.train_with_depth_search(rows, runs, depths=(1, 2))
    saved_model = runs.registry.load(run.run_id)
    scored_df = score(split_df.filter(experiments.IS_TEST), saved_model)
    logged_run = runs.read().first()

    assert saved_model == run.model
    assert (logged_run.model_tag, logged_run.run_status) == ("turbine_gbt", "FINISHED")
    assert logged_run.usable_rows == split_df.count() == 603
    expected_auroc = compute_auroc(
        to_sorted_rows(scored_df.select("margin", F.col("status") == DAMAGED))
    )
    assert logged_run.auroc == pytest.approx(expected_auroc) and expected_auroc > 0.85
    assert_same_rows(
        [cell for cell in logged_run.confusion_matrix if cell.row_count],
        scored_df.groupBy("status", "status_forecast").count(),
    )
    train_stddev = split_df.filter(experiments.IS_TRAIN).agg(F.stddev("an3")).first()[0]
    assert saved_model.scales[0] == pytest.approx(train_stddev)


def test_deep_tree_overfits_noise_and_scores_from_sql(spark):
    random_status = F.expr("IF(hash(an3, an4) > 0, 'healthy', 'damaged')")
    noise_df = usable_rows(labelled(spark, 2500)).withColumn("status", random_status)
    register_sql_function(spark, TrainingSet(noise_df).fit(30, 1), "memorised")
    register_row_function(spark, "memorised")
    noise_df = noise_df.select(sorted(noise_df.columns))
    scored_df = noise_df.selectExpr(
        "status", "memorised_row(to_variant_object(struct(*))) AS label"
    )
    counts = sorted(
        row["count"] for row in scored_df.groupBy("status", "label").count().collect()
    )
    assert sum(counts[:-2]) < 0.02 * 2500


def test_max_fit_rows_limits_examples_but_not_row_count_or_scaler(rows):
    full_set = TrainingSet(usable_rows(rows))
    capped_set = TrainingSet(usable_rows(rows), max_fit_rows=50)
    assert to_sorted_rows(capped_set.examples.groupBy("fold_no").count()) == [
        (0, 25),
        (1, 25),
    ]
    assert (capped_set.row_count, capped_set.scaler) == (603, full_set.scaler)


def test_single_misclassification_lowers_fold_f1_with_capped_fit(spark):
    readings = [
        (1, at(n), *[1.0] * 9, DAMAGED if n == 0 else HEALTHY) for n in range(400)
    ]
    grid_df = experiments.search_depths(
        make_df(spark, LABELLED_SCHEMA, readings), [1], max_fit_rows=10
    )
    f1_with_one_error = 199 / 200 * 199 / 199.5
    scores = grid_df.select("fold0_f1", "fold1_f1").first()
    assert sorted(scores) == pytest.approx([f1_with_one_error, 1])


@pytest.mark.parametrize("partition_rows", [1000, 100], ids=["in turns", "by draw"])
def test_capped_fits_are_evaluated_on_full_validation_fold(
    rows, monkeypatch, partition_rows
):
    monkeypatch.setattr(training, "_PARTITION_ROWS", partition_rows)
    training_set = TrainingSet(
        usable_rows(rows).dropDuplicates(["an3"]), max_fit_rows=50
    )
    (depth_score,), (folds_df, train_dfs) = (
        training_set.cross_validate([2]),
        training_set._folds(),
    )
    assert folds_df.filter("fold_no IN (0, 1)").count() == training_set.row_count > 500
    for fold, train_df in enumerate(train_dfs):
        validation_df = folds_df.filter(f"fold_no = {fold}")
        assert (
            train_df.count() == 50
            and train_df.join(validation_df, "features").isEmpty()
        )
        predictions_df = build_classifier(2).fit(train_df).transform(validation_df)
        expected = MulticlassClassificationEvaluator(metricName="f1").evaluate(
            predictions_df
        )
        assert depth_score.fold_f1[fold] == pytest.approx(expected)


def test_depth_search_and_training_work_with_two_usable_rows(spark, runs):
    readings = [
        (1, at(0), *[n] * 9, status) for n, status in enumerate((HEALTHY, DAMAGED))
    ]
    df = make_df(spark, LABELLED_SCHEMA, readings)
    assert experiments.search_depths(df, depths=(1, 2)).count() == 2
    run, split_df = experiments.train_with_depth_search(df, runs, depths=(1, 2))
    assert score(split_df, run.model).filter("prediction IS NOT NULL").count() == 2
    assert TrainingSet(df.limit(1)).choose_depth((4, 3)) == 3


def test_cross_validation_f1_is_high_for_signal_and_low_for_noise(rows):
    noise_df = rows.withColumn(
        "status", F.expr("IF(hash(reading_ts) > 0, 'healthy', 'damaged')")
    )
    assert experiments.search_depths(rows, depths=[2]).first().mean_f1 > 0.85
    assert experiments.search_depths(noise_df, depths=[8]).first().mean_f1 < 0.6


def test_runs_share_train_test_split_across_depths(rows, runs):
    experiments.train_each_depth(rows, runs, depths=(1, 2))
    shallow, deep = runs.read().orderBy("max_depth").collect()
    assert (shallow.test_rows, shallow.tp + shallow.fn) == (
        deep.test_rows,
        deep.tp + deep.fn,
    )
    assert min(shallow.auroc, deep.auroc) > 0.85


def test_loss_curve_ends_at_full_model_log_loss(rows):
    first, last = experiments.compute_loss_curve(rows, tree_count=2).collect()
    split_df = split_rows(usable_rows(rows).drop("speed"))
    scored_df = score(
        split_df, TrainingSet(split_df.filter(experiments.IS_TRAIN)).fit(tree_count=2)
    )
    true_class_probabilities = [
        row.damage_probability if row.status == DAMAGED else 1 - row.damage_probability
        for row in scored_df.filter(experiments.IS_TEST).collect()
    ]
    assert last.test_loss == pytest.approx(
        -fmean(map(math.log, true_class_probabilities))
    )
    assert last.train_loss < first.train_loss


def test_turbine_holdout_assigns_each_turbine_to_one_split(rows, runs):
    run, split_df = experiments.train_with_turbine_holdout(rows, runs)
    assert split_df.select("turbine_id", "split_name").distinct().count() == 40
    assert run.facts["auroc"] > 0.85


def test_training_at_old_version_reproduces_model_after_label_update(
    rows, runs, folder
):
    table = Workspace(folder).labelled
    table.overwrite(rows)
    runs_by_name = {"original": experiments.train_at_version(table, 0, runs)}
    table_changes.update(table, {"status": DAMAGED}, "an7 > 0")
    runs_by_name["reproduced"] = experiments.train_at_version(table, 0, runs)
    runs_by_name["latest"] = experiments.train_at_version(table, 1, runs)
    original, reproduced, latest = experiments.compare_reproductions(
        table, runs_by_name
    ).collect()
    assert original[1:] == reproduced[1:] and reproduced.changed_forecasts == 0
    assert (
        latest.changed_forecasts > 100 and latest.damaged_rows > original.damaged_rows
    )


@pytest.mark.parametrize(
    ("test_from", "new_version"),
    [(400, 2), (9000, None), (-1, None)],
    ids=["wins", "no test rows", "no train rows"],
)
def test_challenger_is_promoted_only_if_it_beats_champion(
    rows, runs, test_from, new_version
):
    runs.registry.save("weak", make_stump_model(threshold=3.0))
    runs.registry.register("weak", PRODUCTION)
    outcome = experiments.run_champion_challenger(
        rows, runs.registry.catalog().in_stage(), runs, at(test_from)
    )
    assert (outcome.promoted, outcome.new_version) == (
        new_version is not None,
        new_version,
    )
    assert runs.registry.catalog().in_stage().version == (new_version or 1)
