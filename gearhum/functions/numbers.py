"""Numeric helpers for sensor values, where null, NaN and infinity all count as missing."""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def double_sql(value: float) -> str:
    """Format a double as a SQL literal without losing precision."""
    return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"


def is_finite_sql(value: str) -> str:
    """Return a null-safe SQL predicate for finite values. Spark orders NaN above infinity."""
    return f"({value} IS NOT NULL AND abs({value}) < double('inf'))"


def all_finite(col_names: Sequence[str]) -> Column:
    """Check whether all given columns are finite. The result is never null."""
    return F.expr(" AND ".join(is_finite_sql(col_name) for col_name in col_names))


def finite_or_null(col_name: str) -> Column:
    """Replace non-finite values with null so that aggregates ignore them."""
    return F.expr(f"IF({is_finite_sql(col_name)}, {col_name}, NULL)")


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning 0 if the denominator is zero or either value is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def softplus(value: Column) -> Column:
    """Compute ``ln(1 + exp(value))`` in a numerically stable form that avoids overflow."""
    return F.greatest(value, F.lit(0.0)) + F.log1p(F.exp(-F.abs(value)))
