"""Semi and anti joins on a SQL condition, with the sides aliased as ``target`` and ``source``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_safe_join_condition(join_keys: Sequence[str]) -> str:
    """Build a null-safe SQL equality condition on the join keys."""
    return " AND ".join(f"target.{key} <=> source.{key}" for key in join_keys)


def aliased_join(
    target: DataFrame, source: DataFrame, on: str, how: str = "inner"
) -> DataFrame:
    return target.alias("target").join(source.alias("source"), F.expr(on), how)


def semi_join(target: DataFrame, source: DataFrame, on: str) -> DataFrame:
    """Return the ``target`` rows that have at least one match in ``source``."""
    return aliased_join(target, source, on, "left_semi")


def anti_join(target: DataFrame, source: DataFrame, on: str) -> DataFrame:
    """Return the ``target`` rows that have no match in ``source``."""
    return aliased_join(target, source, on, "left_anti")
