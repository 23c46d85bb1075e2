"""Training experiments. Each training run is tracked and saves its fitted model."""

from collections.abc import Mapping, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gearhum.functions.numbers import softplus
from gearhum.learning.evaluation import compute_test_metrics
from gearhum.learning.features import usable_rows
from gearhum.learning.model import TreeEnsemble
from gearhum.learning.registry import PRODUCTION, RegisteredModel
from gearhum.learning.scoring import predicted_label, predicts_positive, tree_outputs
from gearhum.learning.tracking import Run, RunLog
from gearhum.learning.training import (
    CANDIDATE_DEPTHS,
    DEFAULT_DEPTH,
    MAX_FIT_ROWS,
    TrainingSet,
    select_best_depth,
)
from gearhum.operators.sampling import split_groups, split_rows
from gearhum.schemas import DAMAGED, FEATURES, READING_KEY
from gearhum.session import run_concurrently, run_steps_concurrently
from gearhum.sources.literals import create_dataframe
from gearhum.storage.scratch import checkpointed
from gearhum.storage.versioned import VersionedTable

IS_TRAIN = "split_name = 'train'"
IS_TEST = "split_name = 'test'"
LOSS_CURVE_TREES = 20
DEPTH_SCORE_SCHEMA = (
    "max_depth int, usable_rows bigint, fold0_f1 double, fold1_f1 double, mean_f1 double, "
    "is_best boolean"
)
LOSS_CURVE_SCHEMA = "round_no int, usable_rows bigint, train_loss double, test_loss double, is_best boolean"
REPRODUCTION_SCHEMA = (
    "model_name string, version_no bigint, usable_rows bigint, damaged_rows bigint, "
    "accuracy double, changed_forecasts bigint"
)
CHALLENGER_RESULT_SCHEMA = (
    "train_rows bigint, test_rows bigint, production_version bigint, production_auroc double, "
    "challenger_auroc double, promoted boolean, new_version bigint"
)


class Experiment(NamedTuple):
    """A completed run and its usable rows, each tagged with its ``split_name``."""

    run: Run
    rows: DataFrame


class ChallengerResult(NamedTuple):
    train_rows: int
    test_rows: int
    production_version: int
    production_auroc: float | None
    challenger_auroc: float | None
    promoted: bool
    new_version: int | None


def train_with_depth_search(
    labelled_df: DataFrame,
    run_log: RunLog,
    depths: Sequence[int] = CANDIDATE_DEPTHS,
    max_fit_rows: int | None = MAX_FIT_ROWS,
) -> Experiment:
    """Tune tree depth and fit on 90% of the rows, then evaluate on the 10% holdout.

    Trees are fitted on at most ``max_fit_rows`` training rows. Pass None to use all of them.
    """
    split_df = _assign_train_test_split(labelled_df)
    with run_log.track() as run:
        training_set = TrainingSet(split_df.filter(IS_TRAIN), max_fit_rows)
        _fit_and_test(
            run,
            training_set,
            training_set.choose_depth(depths),
            split_df.filter(IS_TEST),
        )
    return Experiment(run, split_df)


def train_each_depth(
    labelled_df: DataFrame, run_log: RunLog, depths: Sequence[int]
) -> list[Run]:
    """Train one run per depth on the same split, so that their metrics are comparable."""
    split_df = _assign_train_test_split(labelled_df)
    training_set = TrainingSet(split_df.filter(IS_TRAIN))

    def train_at_depth(max_depth: int) -> Run:
        with run_log.track(max_depth=max_depth) as run:
            _fit_and_test(run, training_set, max_depth, split_df.filter(IS_TEST))
        return run

    return run_concurrently(labelled_df.sparkSession, train_at_depth, depths)


def train_with_turbine_holdout(gold_df: DataFrame, run_log: RunLog) -> Experiment:
    """Hold out entire turbines to measure how the model generalizes to unseen machines."""
    split_df = checkpointed(split_groups(_select_examples(gold_df), ["turbine_id"]))
    return Experiment(
        _train(run_log, split_df.filter(IS_TRAIN), split_df.filter(IS_TEST)), split_df
    )


def train_at_version(table: VersionedTable, version_no: int, run_log: RunLog) -> Run:
    """Train on all usable rows of a table version, logging the version for reproducibility."""
    with run_log.track(table_version=version_no) as run:
        training_set = TrainingSet(usable_rows(table.read(version_no)))
        run.model = training_set.fit(DEFAULT_DEPTH)
        run.facts.update(max_depth=DEFAULT_DEPTH, usable_rows=training_set.row_count)
    return run


def compare_reproductions(table: VersionedTable, runs: Mapping[str, Run]) -> DataFrame:
    """Compare named runs of :func:`train_at_version`, using the first as the baseline.

    ``accuracy`` uses each run's own table version; ``changed_forecasts`` uses the baseline's.
    """
    baseline_name, baseline_run = next(iter(runs.items()))
    models = {name: run.model for name, run in runs.items()}
    counts_by_version = {
        version_no: _count_forecast_combinations(table.read(version_no), models)
        for version_no in {run.facts["table_version"] for run in runs.values()}
    }

    def summarize_run(name: str, run: Run) -> dict[str, object]:
        run_counts = counts_by_version[run.facts["table_version"]]
        baseline_counts = counts_by_version[baseline_run.facts["table_version"]]
        correct_count = sum(
            row["count"] for row in run_counts if row[name] == row.status
        )
        return {
            "model_name": name,
            "version_no": run.facts["table_version"],
            "usable_rows": run.facts["usable_rows"],
            "damaged_rows": sum(
                row["count"] for row in run_counts if row.status == DAMAGED
            ),
            "accuracy": correct_count / run.facts["usable_rows"],
            "changed_forecasts": sum(
                row["count"]
                for row in baseline_counts
                if row[name] != row[baseline_name]
            ),
        }

    summaries = (summarize_run(name, run) for name, run in runs.items())
    return create_dataframe(table.spark, summaries, REPRODUCTION_SCHEMA)


def run_champion_challenger(
    labelled_df: DataFrame,
    production: RegisteredModel,
    run_log: RunLog,
    test_start: datetime,
) -> ChallengerResult:
    """Train a challenger on readings before ``test_start`` and evaluate it on the rest.

    The challenger is promoted if its AUROC exceeds the production model's.
    """
    usable_df = usable_rows(labelled_df)
    train_df = usable_df.filter(F.col("reading_ts") < test_start)
    test_df = usable_df.filter(F.col("reading_ts") >= test_start)
    train_count = train_df.count()
    production_metrics, run = run_steps_concurrently(
        labelled_df.sparkSession,
        lambda: compute_test_metrics(test_df, production.model),
        lambda: _train(run_log, train_df, test_df) if train_count else None,
    )

    production_auroc = production_metrics["auroc"]
    challenger_auroc = run.facts["auroc"] if run else None
    promoted = (
        production_auroc is not None
        and challenger_auroc is not None
        and challenger_auroc > production_auroc
    )
    new_version = (
        run_log.registry.register(run.run_id, PRODUCTION) if promoted else None
    )
    return ChallengerResult(
        train_rows=train_count,
        test_rows=production_metrics["test_rows"],
        production_version=production.version,
        production_auroc=production_auroc,
        challenger_auroc=challenger_auroc,
        promoted=promoted,
        new_version=new_version,
    )


def search_depths(
    labelled_df: DataFrame,
    depths: Sequence[int] = CANDIDATE_DEPTHS,
    max_fit_rows: int | None = MAX_FIT_ROWS,
) -> DataFrame:
    """Score each depth with two-fold cross-validation on all usable rows.

    Each model is fitted on at most ``max_fit_rows`` rows of its training fold, or all if None.
    """
    training_set = TrainingSet(usable_rows(labelled_df), max_fit_rows)
    scores = training_set.cross_validate(depths)
    return create_dataframe(
        labelled_df.sparkSession,
        (
            {
                "max_depth": score.max_depth,
                "usable_rows": training_set.row_count,
                "fold0_f1": score.fold_f1[0],
                "fold1_f1": score.fold_f1[1],
                "mean_f1": score.mean_f1,
                "is_best": score.max_depth == select_best_depth(scores),
            }
            for score in scores
        ),
        DEPTH_SCORE_SCHEMA,
    )


def compute_loss_curve(
    labelled_df: DataFrame, tree_count: int = LOSS_CURVE_TREES
) -> DataFrame:
    """Compute train and test log loss after each boosting round, using one fit and one scan."""
    split_df = _assign_train_test_split(labelled_df)
    model = TrainingSet(split_df.filter(IS_TRAIN)).fit(DEFAULT_DEPTH, tree_count)

    sign = F.when(F.col("status") == model.label_names[1], 1).otherwise(-1)
    outputs_df = split_df.select(
        "split_name", sign.alias("sign"), tree_outputs(model).alias("outputs")
    )
    cumulative_sums = (
        " + ".join(f"outputs[{i}]" for i in range(tree_no + 1))
        for tree_no in range(tree_count)
    )
    margins_df = outputs_df.selectExpr(
        "split_name",
        "sign",
        f"posexplode(array({', '.join(cumulative_sums)})) AS (tree_no, margin)",
    )
    losses_df = margins_df.withColumn("loss", softplus(F.expr("-2 * sign * margin")))
    round_losses_df = losses_df.groupBy(F.expr("tree_no + 1 AS round_no")).agg(
        F.count("*").alias("usable_rows"),
        F.expr(f"avg(loss) FILTER (WHERE {IS_TRAIN}) AS train_loss"),
        F.expr(f"avg(loss) FILTER (WHERE {IS_TEST}) AS test_loss"),
    )
    curve = round_losses_df.orderBy(F.asc_nulls_last("test_loss"), "round_no").take(
        tree_count
    )
    return create_dataframe(
        labelled_df.sparkSession,
        ({**point.asDict(), "is_best": point is curve[0]} for point in sorted(curve)),
        LOSS_CURVE_SCHEMA,
    )


def _select_examples(labelled_df: DataFrame) -> DataFrame:
    return usable_rows(labelled_df).select(*READING_KEY, *FEATURES, "status")


def _assign_train_test_split(labelled_df: DataFrame) -> DataFrame:
    """Add ``split_name`` to the usable rows. If the train split is empty, assign all rows to it."""
    df = split_rows(_select_examples(labelled_df))
    return (
        df.withColumn("split_name", F.lit("train"))
        if df.filter(IS_TRAIN).isEmpty()
        else df
    )


def _train(run_log: RunLog, train_df: DataFrame, test_df: DataFrame) -> Run:
    with run_log.track() as run:
        _fit_and_test(run, TrainingSet(train_df), DEFAULT_DEPTH, test_df)
    return run


def _fit_and_test(
    run: Run, training_set: TrainingSet, max_depth: int, test_df: DataFrame
) -> None:
    run.model = training_set.fit(max_depth)
    metrics = compute_test_metrics(test_df, run.model)
    usable_count = training_set.row_count + metrics["test_rows"]
    run.facts.update(metrics, max_depth=max_depth, usable_rows=usable_count)


def _count_forecast_combinations(
    df: DataFrame, models: Mapping[str, TreeEnsemble]
) -> list:
    """Count usable rows by status and model forecasts. The result is small enough to collect."""
    forecasts_df = usable_rows(df).select(
        "status",
        *(
            predicted_label(model, predicts_positive(model)).alias(name)
            for name, model in models.items()
        ),
    )
    return forecasts_df.groupBy(*forecasts_df.columns).count().collect()
