"""Alarm threshold tuning and model evaluation against inspection reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gearhum.functions.clock import utc_date
from gearhum.learning.evaluation import count_classes_by_margin
from gearhum.learning.features import filter_finite_features
from gearhum.learning.model import TreeEnsemble
from gearhum.learning.scoring import predicted_label, predicts_positive
from gearhum.operators.enrichment import label_as_of
from gearhum.operators.ordering import running
from gearhum.schemas import DAMAGED, READING_KEY, STATUSES
from gearhum.sources.literals import create_dataframe

# Candidate costs of a false negative (missed damage), relative to one false positive.
FALSE_NEGATIVE_COSTS = (1, 2, 5, 10, 20, 50)


def cheapest_thresholds(
    df: DataFrame,
    model: TreeEnsemble,
    false_negative_costs: Sequence[int] = FALSE_NEGATIVE_COSTS,
) -> DataFrame:
    """For each false negative cost, find the damage margin threshold that minimizes total cost.

    Ties are broken by the highest threshold. The threshold is null if never alarming is cheapest.
    """
    cumulative_df = running(
        count_classes_by_margin(df, model.favouring(DAMAGED)),
        [F.desc("margin")],
        sums={"caught": "positives", "false_alarms": "negatives"},
    )
    damaged_count = cumulative_df.agg(F.sum("positives")).first()[0] or 0
    no_alarm_df = create_dataframe(
        df.sparkSession,
        [{"caught": 0, "false_alarms": 0}],
        "caught bigint, false_alarms bigint",
    )
    candidates_df = cumulative_df.unionByName(
        no_alarm_df, allowMissingColumns=True
    ).withColumn("miss_cost", F.explode(F.lit(list(false_negative_costs))))
    false_negatives_sql = f"({damaged_count} - caught)"
    candidate_sql = f"""struct(miss_cost * {false_negatives_sql} + false_alarms AS total_cost,
                        caught + false_alarms AS alarms,
                        margin, {false_negatives_sql} AS missed, false_alarms)"""
    best_df = candidates_df.groupBy("miss_cost").agg(
        F.expr(f"min({candidate_sql}) AS best")
    )
    return best_df.selectExpr(
        "miss_cost",
        "best.margin AS alarm_margin",
        "best.missed",
        "best.false_alarms",
        "best.total_cost",
    )


def evaluate_against_inspections(
    readings: DataFrame, status_updates: DataFrame, model: TreeEnsemble
) -> DataFrame:
    """Compute metrics per arrival date, using the status as of each reading as ground truth.

    Only readings with finite features and a healthy or damaged status are evaluated.
    """
    predictions_df = filter_finite_features(readings).select(
        *READING_KEY,
        utc_date("arrived_at").alias("arrival_date"),
        (predicted_label(model, predicts_positive(model)) == DAMAGED).alias("is_alarm"),
    )
    labelled_df = label_as_of(predictions_df, status_updates).filter(
        F.col("status").isin(*STATUSES)
    )
    is_damaged = F.col("status") == DAMAGED
    alarm_flag = F.col("is_alarm").cast("int")
    return labelled_df.groupBy("arrival_date").agg(
        F.count("*").alias("checked_count"),
        F.count_if(is_damaged).alias("damaged_count"),
        F.avg((F.col("is_alarm") == is_damaged).cast("int")).alias("accuracy"),
        F.avg(F.when(is_damaged, alarm_flag)).alias("caught_share"),
        F.avg(F.when(~is_damaged, alarm_flag)).alias("false_alarm_rate"),
    )
