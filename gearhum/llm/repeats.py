"""Deduplicate exact substrings across the corpus using longest previous factor (LPF) arrays.

A suffix starts a duplicate if its LPF is at least ``min_bytes`` long. A single suffix array would
take eight times the corpus size, so it is partitioned in a way that preserves every match:

1. Suffixes that share their first ``min_bytes`` bytes have the same anchor (minimizer), the lowest
   hash in that window. Adjacent suffixes usually share it, so one narrow row represents a run.
2. A run whose anchor occurs only once in the corpus can't match, and is pruned before sorting.
3. The remaining runs are grouped by anchor. Tasks sort their suffixes and derive each LPF from the
   nearest smaller positions on either side in the suffix array.
4. A skewed anchor with too many suffixes is salted across several groups. The first occurrences in
   each group are then regrouped in another pass with longer anchors, up to the full ``min_bytes``.

Hashes only determine how suffixes are grouped. Matches are found by comparing bytes.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gearhum.llm.arrays import (
    to_binary_array,
    get_byte_buffer,
    iter_chunk_ranges,
    flatten_lists,
    to_list_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
    ranges,
    find_run_starts,
    sum_segments,
    split_batches,
)
from gearhum.llm.documents import select_document_texts
from gearhum.llm.suffixes import anchored_runs, longest_previous_factors
from gearhum.storage.scratch import materialized, staged

MIN_BYTES = 400
SUFFIXES_PER_GROUP = 1 << 16

# Fraction of a suffix's window that lies outside its anchor. Higher values give longer runs.
_FIRST_LEEWAY, _LEEWAY_DECAY = 5 / 6, 6
_SORT_BATCH_SIZE = 1 << 13
_SLICE_BYTES = 4 << 20
_MATCH_SCHEMA = "doc_id long, start long, end long, data binary"
_RESULT_SCHEMA = (
    "doc_id long, n_bytes long, spans array<struct<start:long,end:long>>, kept binary"
)


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    keep_first: bool = True,
    group_suffixes: int = SUFFIXES_PER_GROUP,
) -> DataFrame:
    """Return each document's ``n_bytes``, maximal removed ``spans`` and ``kept`` UTF-8 bytes.

    A byte is removed if it lies in a substring of ``min_bytes`` that also occurs earlier, ordered
    by ``doc_id`` and offset, in the same document or another. If ``keep_first`` is false, the first
    occurrence is removed too. Occurrences may overlap but never cross document boundaries. ``kept``
    is binary because a removal may split a multi-byte character.

    Null texts are treated as empty, and long texts are not truncated. Null and duplicate ids are
    handled as in :func:`~gearhum.llm.documents.deduplicate_by_id`, other columns are ignored, and
    empty input returns no rows.
    """
    if min_bytes < 1 or group_suffixes < 2:
        raise ValueError("min_bytes must be at least 1, and group_suffixes at least 2")
    texts = select_document_texts(docs).select(
        "doc_id", F.col("text").cast("binary").alias("data")
    )
    passages = texts.withColumn("start", F.lit(0).cast("long"))
    spans_by_pass = []
    while not spans_by_pass or not passages.isEmpty():
        anchor_bytes = min_bytes - int(
            min_bytes * _FIRST_LEEWAY / _LEEWAY_DECAY ** len(spans_by_pass)
        )
        with staged(
            _find_anchor_runs(
                passages, min_bytes, anchor_bytes, seed=len(spans_by_pass)
            )
        ) as runs:
            segments = _extract_candidate_segments(
                passages, runs, min_bytes, group_suffixes
            )
            results = materialized(_find_repeats(segments, min_bytes, keep_first))
        _release_shuffles(docs.sparkSession)
        spans_by_pass.append(results.filter("data IS NULL"))
        passages = results.filter("data IS NOT NULL").drop("end")
    spans = reduce(DataFrame.unionByName, spans_by_pass).groupBy("doc_id")
    spans = spans.agg(
        F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans")
    )
    texts_with_spans = texts.join(spans, "doc_id", "left").withColumn(
        "spans", F.coalesce("spans", F.array())
    )
    return texts_with_spans.mapInArrow(_remove_spans, _RESULT_SCHEMA)


def _release_shuffles(spark: SparkSession) -> None:
    """Request a JVM GC, since Spark only frees finished shuffles after garbage collection."""
    spark.sparkContext._jvm.System.gc()


def _find_anchor_runs(
    passages: DataFrame, min_bytes: int, anchor_bytes: int, seed: int
) -> DataFrame:
    def compute_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs_per_byte = 2 / (min_bytes - anchor_bytes + 2)
        for batch in split_batches(
            batches, "data", int(SUFFIXES_PER_GROUP / runs_per_byte)
        ):
            if blocks := list(
                anchored_runs(
                    *get_byte_buffer(batch["data"]), min_bytes, anchor_bytes, seed
                )
            ):
                runs = {
                    name: np.concatenate([block[name] for block in blocks])
                    for name in blocks[0]
                }
                passage_keys = batch.select(["doc_id", "start"]).take(runs.pop("row"))
                yield pa.record_batch(
                    {"doc_id": passage_keys[0], "start": passage_keys[1], **runs}
                )

    schema = "doc_id long, start long, at long, suffixes long, anchor long, hits long"
    return passages.mapInArrow(compute_runs, schema)


def _extract_candidate_segments(
    passages: DataFrame, runs: DataFrame, min_bytes: int, group_suffixes: int
) -> DataFrame:
    """Extract the bytes of each run whose anchor recurs, with its salted ``group`` key."""
    anchors = runs.groupBy("anchor").agg(
        F.sum("hits").alias("hits"),
        F.ceil(F.sum("suffixes") / group_suffixes).alias("groups"),
    )
    candidate_runs = runs.join(
        materialized(anchors.filter("hits > 1").drop("hits")), "anchor"
    )
    run_list = F.collect_list(F.struct("at", "suffixes", "anchor", "groups")).alias(
        "wanted"
    )
    joined = passages.join(
        candidate_runs.groupBy("doc_id", "start").agg(run_list), ["doc_id", "start"]
    )
    start = F.col("start") + F.col("at")
    return joined.select("doc_id", "start", "data", F.inline("wanted")).select(
        F.xxhash64(
            "anchor", F.pmod(F.xxhash64("doc_id", start), F.col("groups"))
        ).alias("group"),
        (F.col("groups") > 1).alias("split"),
        "doc_id",
        start.alias("start"),
        F.expr(
            f"substring(data, int(at + 1), int(suffixes + {min_bytes - 1})) AS data"
        ),
    )


def _find_repeats(segments: DataFrame, min_bytes: int, keep_first: bool) -> DataFrame:
    """Return spans to remove (null ``data``) and passages for the next pass (non-null ``data``)."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_group(batches):
            group_offsets = np.append(
                find_run_starts(batch["group"].to_numpy()), len(batch)
            )
            sizes = sum_segments(
                pc.binary_length(batch["data"]).to_numpy() - min_bytes + 1,
                group_offsets,
            )
            chunks = (
                batch[group_offsets[a] : group_offsets[b]]
                for a, b in iter_chunk_ranges(sizes, _SORT_BATCH_SIZE)
            )
            yield pa.concat_batches(
                [
                    _find_repeats_in_batch(chunk, min_bytes, keep_first)
                    for chunk in chunks
                ]
            )

    grouped = segments.repartition("group").sortWithinPartitions("group")
    return grouped.mapInArrow(search_partition, _MATCH_SCHEMA)


def _rebatch_by_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows already sorted by ``group`` so that no group is split across batches."""
    pending = []
    for batch in batches:
        if last_group_start := int(find_run_starts(batch["group"].to_numpy())[-1]):
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        elif pending and pending[0]["group"][0] != batch["group"][0]:
            yield pa.concat_batches(pending)
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)


def _find_repeats_in_batch(
    segments: pa.RecordBatch, min_bytes: int, keep_first: bool
) -> pa.RecordBatch:
    """Find repeats in a batch of groups, deduplicating identical segments before suffix sorting."""
    segments = segments.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    encoded = segments["data"].dictionary_encode()
    _, first_rows, occurrences = np.unique(
        encoded.indices, return_index=True, return_counts=True
    )
    data, offsets = get_byte_buffer(encoded.dictionary)
    suffix_counts = np.diff(offsets) - min_bytes + 1
    starts = ranges(offsets[:-1], suffix_counts)
    segment_ids = offsets_to_segment_ids(lengths_to_offsets(suffix_counts))

    lengths, sources = longest_previous_factors(data, starts, min_bytes)
    is_duplicate = lengths >= min_bytes
    is_unresolved = (
        ~is_duplicate & np.asarray(segments["split"])[first_rows][segment_ids]
    )
    if not keep_first:
        is_duplicate[sources[is_duplicate]] = True
        is_duplicate |= occurrences[segment_ids] > 1

    def build_spans(
        rows: np.ndarray, offset: np.ndarray | int, sizes: np.ndarray, content=None
    ):
        start = segments["start"].to_numpy()[rows] + offset
        content = pa.nulls(len(rows), pa.binary()) if content is None else content
        columns = [segments["doc_id"].take(rows), start, start + sizes, content]
        return pa.record_batch(columns, ["doc_id", "start", "end", "data"])

    def mask_to_spans(mask: np.ndarray, with_data: bool) -> pa.RecordBatch:
        run_starts = find_run_starts(segment_ids, mask)
        sizes = (np.diff(run_starts, append=len(mask)) + min_bytes - 1)[
            mask[run_starts]
        ]
        span_starts = starts[run_starts[mask[run_starts]]]
        span_segments = segment_ids[run_starts[mask[run_starts]]]
        content = (
            to_binary_array(data[ranges(span_starts, sizes)], lengths_to_offsets(sizes))
            if with_data
            else None
        )
        return build_spans(
            first_rows[span_segments],
            span_starts - offsets[span_segments],
            sizes,
            content,
        )

    duplicate_rows = np.delete(np.arange(len(segments)), first_rows)
    segment_spans = build_spans(
        duplicate_rows, 0, pc.binary_length(segments["data"]).to_numpy()[duplicate_rows]
    )
    return pa.concat_batches(
        [
            segment_spans,
            mask_to_spans(is_duplicate, False),
            mask_to_spans(is_unresolved, True),
        ]
    )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge overlapping or adjacent spans and remove them from each text. Spans must be sorted."""
    for batch in split_batches(batches, "data", _SLICE_BYTES):
        data, offsets = get_byte_buffer(batch["data"])
        spans, list_offsets = flatten_lists(batch["spans"])
        rows = offsets_to_segment_ids(list_offsets)
        starts, ends = (offsets[rows] + field.to_numpy() for field in spans.flatten())
        running_max_end = np.maximum.accumulate(ends)
        run_starts = np.union1d(
            find_run_starts(rows), np.flatnonzero(starts[1:] > running_max_end[:-1]) + 1
        )
        rows, starts, ends = (
            rows[run_starts],
            starts[run_starts],
            np.maximum.reduceat(ends, run_starts),
        )

        interval_lengths = np.diff(
            np.column_stack((starts, ends)).ravel(), prepend=0, append=len(data)
        )
        kept_bytes = data[
            np.repeat(np.arange(len(interval_lengths)) % 2 == 0, interval_lengths)
        ]
        list_offsets = np.searchsorted(rows, np.arange(len(batch) + 1))
        merged = pa.record_batch(
            {"start": starts - offsets[rows], "end": ends - offsets[rows]}
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(offsets),
                "spans": to_list_array(merged.to_struct_array(), list_offsets),
                "kept": to_binary_array(
                    kept_bytes,
                    offsets - lengths_to_offsets(ends - starts)[list_offsets],
                ),
            }
        )
