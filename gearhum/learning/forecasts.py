"""Incremental forecast table refresh, maintenance ranking and per-file accuracy."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gearhum.learning.features import filter_finite_features
from gearhum.learning.model import TreeEnsemble
from gearhum.learning.scoring import score
from gearhum.operators.matching import semi_join, null_safe_join_condition
from gearhum.operators.ordering import with_global_row_number
from gearhum.operators.table_changes import replace_matching
from gearhum.schemas import DAMAGED, READING_KEY, STATUSES
from gearhum.storage.history import Version
from gearhum.storage.scratch import staged
from gearhum.storage.versioned import VersionedTable


def with_forecast(df: DataFrame, model: TreeEnsemble) -> DataFrame:
    """Add the ``status_forecast`` column."""
    return score(df, model).select(*df.columns, "status_forecast")


def refresh_forecasts(
    forecast_table: VersionedTable,
    gold_df: DataFrame,
    changed_df: DataFrame,
    model: TreeEnsemble,
) -> Version:
    """Rescore the changed readings from ``gold_df`` and replace their stored forecasts.

    ``changed_df`` must contain turbine_id and reading_ts. Pass either the merged corrections or
    the result of ``find_changed_keys`` for two versions, which is slower but covers any change.
    """
    key_types = gold_df.select(*READING_KEY).dtypes
    keys_df = changed_df.select(
        *(F.col(name).cast(dtype) for name, dtype in key_types)
    ).distinct()
    join_condition = null_safe_join_condition(READING_KEY)
    with staged(keys_df) as stale_keys_df:
        rescored_df = with_forecast(
            semi_join(gold_df, stale_keys_df, join_condition), model
        )
        return replace_matching(
            forecast_table, stale_keys_df, join_condition, rescored_df
        )


def rank_for_maintenance(
    readings_df: DataFrame, status_df: DataFrame, model: TreeEnsemble
) -> DataFrame:
    """Rank turbines by the fraction of their readings forecast as damaged.

    ``listed_damaged`` flags turbines that are marked as damaged in ``status_df``.
    """
    counts_df = (
        score(filter_finite_features(readings_df), model)
        .groupBy("turbine_id")
        .agg(
            F.count("*").alias("scored_count"),
            F.count_if(F.col("status_forecast") == DAMAGED).alias("damaged_count"),
        )
    )
    known_damaged_df = status_df.filter(F.col("status") == DAMAGED).selectExpr(
        "double(turbine_id) AS turbine_id", "true AS is_listed"
    )
    summary_df = counts_df.join(
        known_damaged_df.distinct(), "turbine_id", "left"
    ).selectExpr(
        "turbine_id",
        "scored_count",
        "damaged_count",
        "damaged_count / scored_count AS damaged_share",
        "is_listed IS TRUE AS listed_damaged",
    )
    sort_order = [F.desc("damaged_share"), F.desc("scored_count"), "turbine_id"]
    return with_global_row_number(summary_df, sort_order, "rank_no")


def evaluate_per_file(labelled_df: DataFrame, model: TreeEnsemble) -> DataFrame:
    """Compute the row count, usable row count and accuracy on usable rows per ``source_file``."""
    is_correct = F.when(
        F.col("status").isin(*STATUSES), F.expr("status = status_forecast")
    )
    grouped_by_file = with_forecast(labelled_df, model).groupBy("source_file")
    return grouped_by_file.agg(
        F.count("*").alias("row_count"),
        F.count(is_correct).alias("usable_rows"),
        F.avg(is_correct.cast("double")).alias("accuracy"),
    )
