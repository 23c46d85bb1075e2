"""Order-dependent operations that stay distributed under heavy data skew."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gearhum.storage.scratch import checkpointed

_SLICE = "_slice"
_GROUP = "_group"


def deduplicate_by_rank(df: DataFrame, keys: Sequence[str], rank: str) -> DataFrame:
    """Keep the row with the highest value of the SQL expression ``rank`` for each key.

    Uses an aggregation rather than a window, so each task shuffles only one row per key.
    """
    value_columns = [name for name in df.columns if name not in keys]
    top_ranked = df.groupBy(*keys).agg(
        F.max_by(F.struct(*value_columns), F.expr(rank)).alias("_best")
    )
    return top_ranked.select(
        *(name if name in keys else f"_best.{name}" for name in df.columns)
    )


def running(
    df: DataFrame,
    order_by: Sequence[Column | str],
    partition_by: Sequence[str] = (),
    sums: Mapping[str, Column | str] | None = None,
    maxima: Mapping[str, Column | str] | None = None,
) -> DataFrame:
    """Add running ``sums`` of counts and running ``maxima``, up to and including each row.

    A plain window would sort each group in a single task. Instead, rows are range-partitioned into
    evenly sized slices regardless of group boundaries. The window is evaluated per slice, and a
    group that spans slices is combined with its totals from the preceding ones.
    """
    sums, maxima = sums or {}, maxima or {}
    aggregates = {name: F.sum(value) for name, value in sums.items()}
    aggregates |= {name: F.max(value) for name, value in maxima.items()}
    window = Window.partitionBy(_SLICE, *partition_by).orderBy(*order_by)
    window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    results = {name: agg.over(window) for name, agg in aggregates.items()}

    # The partition id breaks ties. Checkpointing pins the sampled range boundaries.
    partitioned = df.repartitionByRange(
        *partition_by, *order_by, F.spark_partition_id()
    )
    sliced = checkpointed(partitioned.withColumn(_SLICE, F.spark_partition_id()))
    if (slice_count := sliced.rdd.getNumPartitions()) > 1:
        # Wrap the group keys in a struct to make the join null-safe.
        sliced = sliced.withColumn(
            _GROUP, F.struct(*partition_by) if partition_by else F.lit(0)
        )
        slice_totals = sliced.groupBy(_GROUP, _SLICE).agg(
            *(agg.alias(name) for name, agg in aggregates.items())
        )
        # At most one group continues into a slice, so this broadcasts at most one row per slice.
        preceding_totals = F.broadcast(
            _preceding_slice_totals(slice_totals, sums, maxima)
        )
        # The window's hash partitioning would give some tasks several slices and others none.
        sliced = sliced.repartitionById(slice_count, _SLICE).join(
            preceding_totals, [_SLICE, _GROUP], "left"
        )
        for name in sums:
            results[name] += F.coalesce(f"_carried.{name}", F.lit(0))
        for name in maxima:
            results[name] = F.greatest(results[name], f"_carried.{name}")
    return sliced.withColumns(results).select(*df.columns, *results)


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], name: str
) -> DataFrame:
    """Add a 1-based row number in the given order, without moving all rows to one partition."""
    return running(df, order_by, sums={name: F.lit(1)})


def _preceding_slice_totals(
    slice_totals: DataFrame, sums: Iterable[str], maxima: Iterable[str]
) -> DataFrame:
    """Return each group's totals over the preceding slices, for every slice after its first."""
    window = (
        Window.partitionBy(_GROUP)
        .orderBy(_SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    totals = F.struct(
        *(F.sum(name).over(window).alias(name) for name in sums),
        *(F.max(name).over(window).alias(name) for name in maxima),
    )
    has_preceding = (F.count("*").over(window) > 0).alias("_continues")
    return slice_totals.select(
        _GROUP, _SLICE, totals.alias("_carried"), has_preceding
    ).filter("_continues")
