"""Shard documents along a Hilbert curve over their metadata to enable file-level data skipping.

Each dimension is quantised into roughly equal-frequency cells, based on exact value counts.
Documents are sorted by their cell's Hilbert index and split into contiguous ranges. The curve is
continuous, so each range covers a compact region in all dimensions at once.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gearhum.llm.documents import deduplicate_by_id, sanitize_text
from gearhum.operators.ordering import running
from gearhum.session import run_concurrently
from gearhum.storage.scratch import materialized

CELL_BITS = 8


def document_size() -> Column:
    """Return the size of a document's text in UTF-8 bytes, plus one separator byte."""
    return F.octet_length(sanitize_text()).cast("long") + 1


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[Column | str],
    shards: int,
    balance: str = "bytes",
    cell_bits: int = CELL_BITS,
) -> DataFrame:
    """Return each document's ``size``, ``text_crc32``, ``curve_index``, ``shard`` and ``slot``.

    Slots are consecutive within a shard. With ``balance="bytes"``, a shard's size differs from the
    mean by at most the size of the largest document. With ``"rows"``, row counts differ by at most
    one. Ties on the curve are broken by checksum and id, which keeps duplicates adjacent and lets
    a skewed cell be split across shards like any other range.

    Null text is treated as empty, and a null value maps to its dimension's first cell. Null and
    duplicate ids are handled by :func:`~gearhum.llm.documents.deduplicate_by_id`. Other columns
    are ignored, and empty input returns no rows.
    """
    if balance not in ("bytes", "rows") or shards < 1:
        raise ValueError(
            'balance must be "bytes" or "rows", and shards must be positive'
        )
    if not (1 <= cell_bits <= 16 and 1 <= cell_bits * len(dimensions) <= 63):
        raise ValueError(
            "there must be 1 to 16 bits per dimension, and at most 63 in all"
        )
    axes = [f"axis{i}" for i in range(len(dimensions))]
    points = deduplicate_by_id(docs).select(
        "doc_id", document_size(), F.crc32(sanitize_text()), *dimensions
    )
    points = materialized(points.toDF("doc_id", "size", "text_crc32", *axes))
    cell_bounds = run_concurrently(
        docs.sparkSession,
        lambda axis: _compute_cell_bounds(points, axis, cell_bits),
        axes,
    )

    @F.arrow_udf("long")
    def curve_index(*values: pa.Array) -> pa.Array:
        cells = [_assign_cells(*pair) for pair in zip(values, cell_bounds, strict=True)]
        return pa.array(hilbert_index(np.array(cells), cell_bits))

    indexed = materialized(
        points.withColumn("curve_index", curve_index(*axes)).drop(*axes)
    )
    weight = F.col("size") if balance == "bytes" else F.lit(1)
    total_weight = indexed.agg(F.sum(weight)).first()[0] or 1
    sums = {"reach": weight, "number": F.lit(1)}
    ordered = running(indexed, ["curve_index", "text_crc32", "doc_id"], sums=sums)
    # Assign each document to the shard containing the midpoint of its cumulative weight range.
    twice_midpoint = (2 * F.col("reach") - weight).cast("decimal(20)")
    shard = F.call_function(
        "div", twice_midpoint * shards, F.lit(2 * total_weight)
    ).cast("int")
    sharded = materialized(ordered.withColumn("shard", shard))
    shard_starts = F.broadcast(
        sharded.groupBy("shard").agg(F.min("number").alias("first"))
    )
    return sharded.join(shard_starts, "shard").select(
        *indexed.columns, "shard", (F.col("number") - F.col("first")).alias("slot")
    )


def write_shards(
    docs: DataFrame, assignment: DataFrame, path: str, file_rows: int = 50_000
) -> None:
    """Write the documents to a new Parquet dataset, partitioned by shard and in Hilbert order.

    Each file holds up to ``file_rows`` consecutive slots, so multiple tasks can write one shard and
    readers can skip files using Parquet statistics. Existing ``shard`` and ``slot`` columns are
    replaced.
    """
    unique_docs = deduplicate_by_id(docs).drop("shard", "slot")
    sharded = unique_docs.join(assignment.select("doc_id", "shard", "slot"), "doc_id")
    max_shard, max_slot = assignment.agg(F.max("shard"), F.max("slot")).first()
    files_per_shard = (max_slot or 0) // file_rows + 1
    partition_id = (
        F.col("shard") * files_per_shard + F.floor(F.col("slot") / file_rows)
    ).cast("int")
    partitioned = sharded.repartitionById(
        ((max_shard or 0) + 1) * files_per_shard, partition_id
    )
    partitioned.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each column of ``cells``, with ``bits`` bits per coordinate.

    See J. Skilling, "Programming the Hilbert curve" (2004).
    """
    axes = cells.astype(np.int64)
    for bit in range(bits - 1, 0, -1):
        low_mask = (1 << bit) - 1
        for axis in axes:
            is_set = axis >> bit & 1
            swap_bits = (axes[0] ^ axis) & low_mask * (1 - is_set)
            axis ^= swap_bits
            axes[0] ^= swap_bits | low_mask * is_set
    index = np.zeros(axes.shape[1], np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            index = index << 1 | (index ^ axis >> bit) & 1
    return index


def _compute_cell_bounds(points: DataFrame, axis: str, bits: int) -> pa.Table:
    """Return the lower bounds (``lowest``) of up to ``2 ** bits`` cells. Equal values share a cell."""
    values = points.select(axis).dropna()
    ranked = running(values.groupBy(axis).count(), [axis], sums={"reach": "count"})
    quantile = (F.col("reach") - F.col("count") / 2) / max(1, values.count())
    cells = ranked.groupBy(F.floor(quantile * (1 << bits)).alias("cell"))
    return cells.agg(F.min(axis).alias("lowest")).toArrow().sort_by("cell")


def _assign_cells(values: pa.Array, bounds: pa.Table) -> np.ndarray:
    rows = (
        np.searchsorted(
            np.asarray(bounds["lowest"]), np.asarray(values.drop_null()), "right"
        )
        - 1
    )
    cells = np.zeros(len(values), np.int64)
    cells[np.asarray(values.is_valid())] = np.asarray(bounds["cell"])[rows]
    return cells
