"""Exact quantiles for groups that are too large for a single task.

Spark's ``percentile`` collects all distinct values of a group in one task. This module first uses a
sketch to bracket each quantile, then snaps values outside the brackets to the bracket edges. That
preserves the sort order and leaves few distinct values to count, shuffle and rank. If a quantile
falls on a snapped value, the brackets missed it and the computation is retried with wider ones.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gearhum.functions.numbers import double_sql
from gearhum.operators.matching import aliased_join, null_safe_join_condition
from gearhum.operators.ordering import running
from gearhum.operators.sketches import MAX_RANK_ERROR, sketch_values
from gearhum.storage.scratch import materialized

# In smaller groups, a bracket may exclude the adjacent value needed for interpolation.
_MIN_BRACKETED_VALUES = int(4 / MAX_RANK_ERROR)

_SUMMARY_STATS = ("value_count", "min_value", "max_value", "mean_value", "stddev_value")


def describe_values(
    df: DataFrame,
    group_by: Sequence[str],
    quantiles: Mapping[str, float],
    rank_margin: float = MAX_RANK_ERROR,
) -> DataFrame:
    """Compute the count, min, max, mean, sample standard deviation and exact quantiles per group.

    The input column ``value`` must be finite. ``quantiles`` maps output column names to fractions.
    A quantile that falls between two values is interpolated linearly. The initial brackets extend
    ``rank_margin`` to either side of each fraction.
    """
    while True:
        summary = materialized(_describe(df, group_by, quantiles, rank_margin))
        if summary.filter("is_missed").isEmpty():
            return summary.drop("is_missed")
        rank_margin *= 8


def _describe(
    df: DataFrame,
    group_by: Sequence[str],
    quantiles: Mapping[str, float],
    rank_margin: float,
) -> DataFrame:
    edge_fractions = [
        min(max(fraction + sign * rank_margin, 0.0), 1.0)
        for fraction in sorted(quantiles.values())
        for sign in (-1, 1)
    ]
    sketches = materialized(
        sketch_values(df, group_by, edge_fractions).selectExpr(
            *group_by, *_SUMMARY_STATS, "quantiles AS edges"
        )
    )
    target_keys = [f"target.{name}" for name in group_by]
    snapped = _snap_to_brackets(len(quantiles)) if rank_margin < 1 else F.col("value")
    side = F.signum(F.col("value") - snapped).alias("side")
    buckets = aliased_join(df, sketches, null_safe_join_condition(group_by)).groupBy(
        *target_keys, snapped.alias("value"), side
    )
    ranked = running(
        buckets.count(), ["value", "side"], group_by, sums={"values_so_far": "count"}
    )
    quantile_columns = [
        interpolate_quantile(fraction).alias(name)
        for name, fraction in quantiles.items()
    ]
    covers_quantile = " OR ".join(
        f"(values_so_far > floor({position}) AND values_so_far - count <= ceil({position}))"
        for position in map(_position_sql, quantiles.values())
    )
    is_missed = F.expr(f"any(side != 0 AND ({covers_quantile})) AS is_missed")
    groups = aliased_join(ranked, sketches, null_safe_join_condition(group_by)).groupBy(
        *target_keys, *_SUMMARY_STATS
    )
    return groups.agg(*quantile_columns, is_missed)


def _snap_to_brackets(bracket_count: int) -> Column:
    """Snap values outside the brackets to the nearest edge below, or the lowest edge if none."""
    candidates = ", ".join(
        f"IF(value >= edges[{2 * i}], least(value, edges[{2 * i + 1}]), NULL)"
        for i in range(bracket_count)
    )
    return F.expr(
        f"IF(value_count < {_MIN_BRACKETED_VALUES}, value, greatest(edges[0], {candidates}))"
    )


def _position_sql(fraction: float) -> str:
    return f"({double_sql(fraction)} * (value_count - 1))"


def interpolate_quantile(fraction: float) -> Column:
    """Build a quantile aggregate over ``value``, ``values_so_far`` and ``value_count``."""
    position = _position_sql(fraction)
    lower = f"min(IF(values_so_far > floor({position}), value, NULL))"
    upper = f"min(IF(values_so_far > ceil({position}), value, NULL))"
    return F.expr(
        f"{lower} + ({upper} - {lower}) * max({position} - floor({position}))"
    )
