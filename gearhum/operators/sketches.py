"""Single-pass summary statistics using fixed-size sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gearhum.functions.numbers import double_sql

# Upper bound on a sketched quantile's normalized rank error (40 standard errors).
MAX_RANK_ERROR = 0.001
_QUANTILE_SKETCH_SIZE = 8192
# 2^14 HLL registers give a standard error under 1% in about 16 kB.
DISTINCT_SKETCH_BITS = 14
_SKETCHES_PER_MERGE = 1000


def sketch_values(
    df: DataFrame,
    group_by: Sequence[str],
    fractions: Sequence[float],
    sketches_per_merge: int = _SKETCHES_PER_MERGE,
) -> DataFrame:
    """Summarize the double or bigint column ``value`` per group, ignoring nulls.

    ``value_count``, ``min_value``, ``max_value``, ``mean_value`` and ``stddev_value`` are exact.
    ``approx_distinct`` and the ``quantiles`` array are estimates; each quantile is a value from
    the input. Spark prunes any unused aggregates.

    Every task builds one sketch per group. These are merged in two stages, whereas
    ``percentile_approx`` would merge them all in a single task.
    """
    dtype = df.schema["value"].dataType.simpleString()
    bucket_id = F.floor(F.spark_partition_id() / sketches_per_merge)
    buckets = df.select(*group_by, "value", bucket_id.alias("_share")).groupBy(
        *group_by, "_share"
    )
    partial_stats = buckets.agg(
        F.expr("count(value) AS size"),
        F.expr("min(value) AS least"),
        F.expr("max(value) AS greatest"),
        F.expr("avg(value) AS mean"),
        F.expr("var_pop(value) AS variance"),
        F.expr(f"kll_sketch_agg_{dtype}(value, {_QUANTILE_SKETCH_SIZE}) AS ranks"),
        F.expr(
            f"hll_sketch_agg(nvl2(value, xxhash64(value), NULL), {DISTINCT_SKETCH_BITS}) seen"
        ),
    )
    merged = partial_stats.groupBy(*group_by).agg(
        F.expr("sum(size) AS value_count"),
        F.expr("min(least) AS min_value"),
        F.expr("max(greatest) AS max_value"),
        F.expr("try_divide(sum(size * mean), sum(size)) AS mean_value"),
        # One entry per non-empty first-stage bucket.
        F.expr(
            "collect_list(IF(size > 0, struct(size, mean, variance), NULL)) AS shares"
        ),
        F.expr(f"kll_merge_agg_{dtype}(ranks, {_QUANTILE_SKETCH_SIZE}) AS ranks"),
        F.expr("hll_sketch_estimate(hll_union_agg(seen)) AS approx_distinct"),
    )
    bucket_sum_of_squares = (
        "share.size * (share.variance + pow(share.mean - mean_value, 2))"
    )
    sum_of_squares = (
        f"aggregate(shares, 0D, (total, share) -> total + {bucket_sum_of_squares})"
    )
    fractions_sql = f"array({', '.join(map(double_sql, fractions))})"
    return merged.selectExpr(
        "* EXCEPT (shares, ranks)",
        f"IF(value_count > 1, sqrt({sum_of_squares} / (value_count - 1)), NULL) AS stddev_value",
        f"IF(value_count > 0, kll_sketch_get_quantile_{dtype}(ranks, {fractions_sql}), NULL) AS quantiles",
    )
