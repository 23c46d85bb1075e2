"""Exact BM25 search over tokenised documents: rows of ``doc_id``, ``length`` and ``ids``.

Every query is evaluated against every index shard. Each task keeps the top-k matches of its shards.
The merged ranking stops where the first truncated task list ends, so no better match is missed.

Shards are built once and stored, one per row. Each holds documents with similar vocabulary and
total weight, along with upper bounds on their scores. A query scans its most promising shard first,
then prunes shards whose bound is below its current top-k threshold. The remaining scores are
estimated in single precision, and all top-k candidates are rescored exactly.

The assignment of documents to topics and shards affects performance only, never scores.
"""

from collections.abc import Collection, Iterator, Sequence
from functools import cached_property
from itertools import pairwise
from math import prod
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gearhum.llm.arrays import (
    to_binary_array,
    get_byte_buffer,
    iter_chunk_ranges,
    lengths_to_offsets,
    ranges,
    with_memory_release,
    find_run_starts,
    split_batches,
)

# Standard BM25 parameters: term frequency saturation and document length normalisation.
K1, B = 1.2, 0.75
# Scores are integer multiples of this unit, so sums don't depend on sharding or summation order.
SCORE_UNIT = 2.0**-30
# Approximate maximum number of documents per shard, regardless of document length.
SHARD_DOCS = 8192

_COUNTING_BYTES = 1 << 20
_DENSE_LIST_SHARE = 1 / 32
_CELLS_AT_ONCE, _CELLS_HELD = 1 << 20, 1 << 25
_HITS_PER_BATCH = 1 << 16
_SHARDS_PER_BATCH = 16
_POSTING_BYTES = 8
# Documents with the highest rare-term weight would loosen score bounds, so they get separate shards.
_OUTLIER_FRACTION = 1 / 32
# The match budget is split across at most this many tasks. More tasks don't reduce per-task depth.
_MATCHES_PER_SEARCH, _SHARING_TASKS = 3 << 16, 8
_TOPICS = 8
_TOPIC_SAMPLE_DOCS = 1024
_TOPIC_STEPS = 8


class CorpusStatistics(NamedTuple):
    idf: np.ndarray
    mean_length: float
    id_type: np.dtype
    count_type: np.dtype


class Postings(NamedTuple):
    """Distinct (document, term) pairs with their term frequencies, sorted by document and term."""

    docs: np.ndarray
    terms: np.ndarray
    counts: np.ndarray


class TermLists(NamedTuple):
    """A dense document-term count ``table`` for ``common`` terms, plus sparse ``rare`` postings."""

    common: np.ndarray
    table: np.ndarray
    rare: Postings

    def only(self, keep_mask: np.ndarray) -> "TermLists":
        """Filter to the documents selected by ``keep_mask`` and reindex them from zero."""
        if keep_mask.all():
            return self
        docs, terms, counts = (field[keep_mask[self.rare.docs]] for field in self.rare)
        rare = Postings(np.cumsum(keep_mask)[docs] - 1, terms, counts)
        return TermLists(self.common, self.table[keep_mask], rare)


class Query(NamedTuple):
    """The distinct terms of a document, and its topic."""

    terms: np.ndarray
    topic: int


class Ranking(NamedTuple):
    """A query's top matches in rank order. ``is_whole`` is true if the list was not truncated."""

    scores: np.ndarray
    doc_ids: np.ndarray
    lengths: np.ndarray
    is_whole: bool


class QueryTerms:
    """Term-query incidence matrix for a batch of queries."""

    def __init__(self, queries: Sequence[np.ndarray], vocab_size: int):
        terms = np.concatenate(queries, dtype=np.intp)
        is_query_term = np.bincount(terms, minlength=vocab_size) > 0
        # Terms that appear in no query all map to row 0.
        self._row_of = np.cumsum(is_query_term) * is_query_term
        self._marks = np.zeros((1 + is_query_term.sum(), len(queries)), bool)
        flat_indices = (self._row_of * len(queries)).take(terms)
        flat_indices += np.repeat(np.arange(len(queries)), [*map(len, queries)])
        self._marks.ravel()[flat_indices] = True

    def marks(self, terms: np.ndarray, queries: np.ndarray) -> np.ndarray:
        """Return a boolean incidence matrix with one row per term and one column per query."""
        return self._marks.take(self._row_of.take(terms), axis=0).take(
            queries, axis=1, mode="clip"
        )

    def pairs(
        self, terms: np.ndarray, queries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row and column indices of true entries in :meth:`marks`, ordered by row."""
        columns = np.full(self._marks.shape[1], -1)
        columns[queries] = np.arange(len(queries))
        mask = self._marks.take(self._row_of.take(terms), axis=0)
        mask &= columns >= 0
        rows, query_indices = _nonzero_indices(mask)
        return rows, columns.take(query_indices)


class Bm25Index:
    """BM25 index for one shard. Weights use corpus-wide statistics and are in score units."""

    def __init__(
        self,
        lists: TermLists,
        lengths: np.ndarray,
        corpus: CorpusStatistics,
        dtype: type = np.float64,
    ):
        self._common, self._table, self._rare = lists
        self._size = len(lengths)
        self._vocabulary = len(corpus.idf)
        self._weights = _compute_table_weights(lists, lengths, corpus, dtype)
        self._rare_weights = _weights(self._rare, lengths, corpus, dtype)
        self._rare_terms, self._rare_columns = _unique_with_inverse(self._rare.terms)
        self.cells_per_query = self._size + len(self._common)

    def scores_like(self, doc: int) -> np.ndarray:
        """Score every document, using the distinct terms of document ``doc`` as the query."""
        (docs, terms, _), is_query_term = self._rare, np.zeros(self._vocabulary, bool)
        is_query_term[self._common[self._table[doc] > 0]] = True
        is_query_term[terms[slice(*docs.searchsorted([doc, doc + 1]))]] = True
        hits = np.flatnonzero(is_query_term.take(terms))
        sparse_scores = np.bincount(docs[hits], self._rare_weights[hits], self._size)
        return sparse_scores + self._weights @ is_query_term[self._common]

    def scores(self, query_terms: QueryTerms, queries: np.ndarray) -> np.ndarray:
        """Return a score matrix with one row per query and one column per document."""
        dtype = self._weights.dtype
        docs = self._rare.docs
        columns = self._rare_columns
        scores = (
            query_terms.marks(self._common, queries).astype(dtype).T @ self._weights.T
        )

        terms, query_indices = query_terms.pairs(self._rare_terms, queries)
        sizes = np.bincount(terms, minlength=len(self._rare_terms))
        # Terms that are rare in this shard but frequently queried are also cheaper to score densely.
        is_dense = sizes * np.bincount(columns) > _DENSE_LIST_SHARE**2 * scores.size
        dense = np.flatnonzero(is_dense[columns])
        sparse = np.flatnonzero(~is_dense[columns])
        if len(dense):
            weights = np.zeros((is_dense.sum(), self._size), dtype)
            weights[np.cumsum(is_dense)[columns[dense]] - 1, docs[dense]] = (
                self._rare_weights[dense]
            )
            scores += (
                query_terms.marks(self._rare_terms[is_dense], queries).astype(dtype).T
                @ weights
            )

        starts, sizes = (
            lengths_to_offsets(sizes)[columns[sparse]],
            sizes[columns[sparse]],
        )
        query_indices *= self._size
        for chunk in (
            slice(*bounds) for bounds in iter_chunk_ranges(sizes, _HITS_PER_BATCH)
        ):
            flat_indices = query_indices.take(ranges(starts[chunk], sizes[chunk]))
            flat_indices += docs[sparse[chunk]].repeat(sizes[chunk])
            np.add.at(
                scores.ravel(),
                flat_indices,
                self._rare_weights[sparse[chunk]].repeat(sizes[chunk]),
            )
        return scores


def compute_corpus_statistics(
    tokens: DataFrame, vocab_size: int, id_type: np.dtype
) -> CorpusStatistics:
    """Compute corpus-wide BM25 statistics, collecting at most one row per token id."""

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(vocab_size, np.int64)
        for batch in split_batches(batches, "ids", _COUNTING_BYTES):
            _, terms, _ = count_terms(*unpack_token_ids(batch["ids"], id_type))
            doc_freqs += np.bincount(terms, minlength=vocab_size)
        yield pa.record_batch(
            {"term": np.flatnonzero(doc_freqs), "docs": doc_freqs[doc_freqs > 0]}
        )

    counts = tokens.select("ids").mapInArrow(count_doc_freqs, "term long, docs long")
    counts = counts.groupBy("term").agg(F.sum("docs").alias("docs")).toArrow()
    doc_freqs = np.zeros(vocab_size)
    doc_freqs[counts["term"].to_numpy()] = counts["docs"].to_numpy()
    num_docs, mean_length, max_length = tokens.agg(
        F.count("*"), F.avg("length"), F.max("length")
    ).first()
    idf = np.log1p((num_docs - doc_freqs + 0.5) / (doc_freqs + 0.5))
    return CorpusStatistics(
        idf, mean_length or 1.0, id_type, np.min_scalar_type(max_length or 0)
    )


def build_index_entries(
    tokens: DataFrame, corpus: CorpusStatistics, parts: int
) -> DataFrame:
    """Build a storable entry per document: distinct terms, term counts, total weight and topic.

    Topics are fitted on a sample of about 1,024 documents.
    """
    centroids = _fit_topic_centroids(tokens, corpus)

    def build_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "ids", _COUNTING_BYTES):
            docs, terms, counts = postings = count_terms(
                *unpack_token_ids(batch["ids"], corpus.id_type)
            )
            offsets = lengths_to_offsets(np.bincount(docs))
            weights = _weights(postings, batch["length"].to_numpy(), corpus)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "length": batch["length"],
                    "topic": _find_nearest_centroids(centroids, terms, offsets),
                    "weight": np.add.reduceat(weights, offsets[:-1]),
                    "terms": to_binary_array(terms, offsets),
                    "counts": to_binary_array(
                        counts.astype(corpus.count_type), offsets
                    ),
                }
            )

    schema = "doc_id long, length long, topic long, weight double, terms binary, counts binary"
    return tokens.mapInArrow(build_entries, schema).repartition(parts)


def build_queries(entries: DataFrame, id_type: np.dtype) -> dict[int, Query]:
    """Collect a small set of :func:`build_index_entries` rows as queries keyed by ``doc_id``."""
    rows = entries.select("doc_id", "terms", "topic").collect()
    return {
        doc_id: Query(np.frombuffer(terms, id_type), topic)
        for doc_id, terms, topic in rows
    }


def build_index_shards(
    entries: DataFrame, corpus: CorpusStatistics, shard_bytes: int
) -> DataFrame:
    """Pack each partition of :func:`build_index_entries` into shards to store and search repeatedly."""

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _coalesce_batches(batches, shard_bytes * _SHARDS_PER_BATCH):
            for outlier_fraction in (_OUTLIER_FRACTION, 0):
                is_outlier = np.zeros(len(batch), bool)
                for indices in _partition_into_shards(
                    batch, shard_bytes, corpus.id_type
                ):
                    row, is_outlier[indices] = _serialize_shard(
                        batch.take(indices), corpus, outlier_fraction
                    )
                    yield row
                batch = batch.filter(is_outlier)

    schema = ", ".join(f"{name} binary" for name in _shard_column_dtypes(corpus))
    return entries.mapInArrow(with_memory_release(build_shards), schema)


def search(
    entries: DataFrame,
    queries: Sequence[Query],
    corpus: CorpusStatistics,
    shard_bytes: int,
    num_tasks: int,
    first_depth: int,
    excluded_ids: Collection[int] = (),
) -> Iterator[Ranking]:
    """Run a one-off :func:`search_shards` over index entries, without storing the shards."""
    shards = build_index_shards(entries.coalesce(num_tasks), corpus, shard_bytes)
    return search_shards(shards, queries, corpus, num_tasks, first_depth, excluded_ids)


def search_shards(
    shards: DataFrame,
    queries: Sequence[Query],
    corpus: CorpusStatistics,
    num_tasks: int,
    first_depth: int,
    excluded_ids: Collection[int] = (),
) -> Iterator[Ranking]:
    """Return each query's top-ranked documents, omitting those in ``excluded_ids``.

    Ties are broken by ascending id. Smaller query batches get longer rankings. The first query's
    ranking is either complete or has at least ``first_depth`` matches.
    """
    depth = max(
        1, _MATCHES_PER_SEARCH // (len(queries) * min(num_tasks, _SHARING_TASKS))
    )
    depths = np.array([first_depth] + [min(depth, first_depth)] * (len(queries) - 1))
    payload = ([*map(tuple, queries)], np.sort(np.fromiter(excluded_ids, np.int64)))
    broadcast = shards.sparkSession.sparkContext.broadcast(payload)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_tuples, sorted_excluded_ids = broadcast.value
        matches, buffered = (
            _TopKMatches([*map(Query._make, query_tuples)], depths, len(corpus.idf)),
            [],
        )
        for row in (row for batch in batches for row in batch.to_struct_array()):
            if len(shard := _Shard(row, corpus, sorted_excluded_ids)):
                buffered.append(shard)
            if sum(buffered_shard.cells for buffered_shard in buffered) >= _CELLS_HELD:
                matches.add(buffered)
                buffered = []
        if buffered:
            matches.add(buffered)
        yield matches.listed()

    try:
        results = (
            shards.coalesce(num_tasks)
            .mapInArrow(with_memory_release(search_partition), _TopKMatches.SCHEMA)
            .toArrow()
        )
    finally:
        broadcast.destroy()
    return _merged(results, len(queries))


def unpack_token_ids(
    packed: pa.Array, id_type: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened token ids of all documents, and each document's offset."""
    data, offsets = get_byte_buffer(packed)
    return data.view(id_type), offsets // id_type.itemsize


def count_terms(ids: np.ndarray, offsets: np.ndarray) -> Postings:
    bits = 8 * ids.itemsize
    docs = np.arange(len(offsets) - 1, dtype=np.min_scalar_type(len(offsets) << bits))
    pairs, counts = np.unique(
        np.repeat(docs << bits, np.diff(offsets)) | ids, return_counts=True
    )
    return Postings((pairs >> bits).astype(np.intp), pairs.astype(ids.dtype), counts)


def term_lists(postings: Postings, num_docs: int) -> TermLists:
    """Split postings into dense and sparse parts. Counts that overflow a byte stay sparse."""
    docs, terms, counts = postings
    is_common = np.bincount(terms) > _DENSE_LIST_SHARE * num_docs
    is_dense = is_common.take(terms) & (counts < 256)
    table = np.zeros((num_docs, is_common.sum()), np.uint8)
    table[docs[is_dense], np.cumsum(is_common).take(terms[is_dense]) - 1] = counts[
        is_dense
    ]
    return TermLists(
        np.flatnonzero(is_common),
        table,
        Postings(*(field[~is_dense] for field in postings)),
    )


class _Shard:
    """A stored shard, decompressed lazily. Omits ``excluded_ids``, which must be sorted."""

    def __init__(
        self, row: pa.StructScalar, corpus: CorpusStatistics, excluded_ids: np.ndarray
    ):
        dtypes = _shard_column_dtypes(corpus)
        columns = {
            name: np.frombuffer(row[name].as_py(), dtype)
            for name, dtype in dtypes.items()
        }
        left, right = (
            excluded_ids.searchsorted(columns["doc_ids"], side)
            for side in ("left", "right")
        )
        self._stored = columns
        self._corpus = corpus
        self._is_kept = left == right
        self.doc_ids, self.lengths = (
            columns[name][self._is_kept] for name in ("doc_ids", "lengths")
        )
        self.ceiling = columns["weights"][self._is_kept].max(initial=0)
        self.rare_ceiling = columns["rare_weights"][self._is_kept].max(initial=0)
        self.common = columns["common"]
        self.means = columns["means"]
        self.peaks = columns["peaks"]
        self._shape = len(self._is_kept), len(self.common)
        self.cells = prod(self._shape) + 2 * _POSTING_BYTES * len(columns["docs"])

    def __len__(self) -> int:
        return len(self.doc_ids)

    @cached_property
    def rough(self) -> Bm25Index:
        return Bm25Index(self._lists, self.lengths, self._corpus, np.float32)

    def exact(self, docs: np.ndarray) -> Bm25Index:
        """Build a double-precision index over ``docs``, which must be distinct and sorted."""
        lists = self._lists.only(np.bincount(docs, minlength=len(self)) > 0)
        return Bm25Index(lists, self.lengths[docs], self._corpus)

    def release_estimates(self) -> None:
        vars(self).pop("rough", None)

    @cached_property
    def _lists(self) -> TermLists:
        buffer = pa.decompress(self._stored["cells"], prod(self._shape), "zstd")
        table = np.frombuffer(buffer, np.uint8).reshape(self._shape)
        rare = Postings(*(self._stored[name] for name in Postings._fields))
        return TermLists(self.common, table, rare).only(self._is_kept)


class _TopKMatches:
    """Tracks a task's top-k matches per query, where ``depths`` gives each query's k."""

    # ``is_cut`` flags the last match of a truncated list.
    SCHEMA = "query int, score long, doc_id long, length long, is_cut boolean"

    def __init__(self, queries: Sequence[Query], depths: np.ndarray, vocab_size: int):
        self._asked = QueryTerms([query.terms for query in queries], vocab_size)
        self._sizes = np.array([len(query.terms) for query in queries])
        self._by_topic = np.argsort([query.topic for query in queries], kind="stable")
        self._depths, self._seen = depths, 0
        # Sorted keys: the query index in the high bits, one of its top estimates in the low 32.
        self._top_estimates = np.empty(0, np.int64)
        self._floors = np.zeros(len(queries), np.float32)
        self._best = np.empty((4, 0), np.int64)

    def add(self, shards: Sequence[_Shard]) -> None:
        """Find candidates in the shards, rescore them exactly and merge them into the top k."""
        shards, order = sorted(shards, key=lambda shard: -shard.ceiling), self._by_topic
        means, bounds = self._prospects(shards)
        sizes = np.array([*map(len, shards)])
        best_shards = (means * np.minimum(sizes[:, None], self._depths)).argmax(axis=0)
        candidates = [
            [*self._screen(shard, order[best_shards[order] == i])]
            for i, shard in enumerate(shards)
        ]
        for i, shard in enumerate(shards):
            needs_scan = (best_shards != i) & (bounds[i] >= self._floors)
            candidates[i] += self._screen(shard, order[needs_scan[order]])
            shard.release_estimates()

        rescored = (
            self._settle(shard, *hits)
            for i, shard in enumerate(shards)
            for hits in candidates[i]
        )
        matches = np.concatenate([self._best, *rescored], axis=1)
        matches = matches.take(
            np.lexsort((matches[2], -matches[1], matches[0])), axis=1
        )
        ranks = (
            np.arange(matches.shape[1])
            - lengths_to_offsets(np.bincount(matches[0]))[matches[0]]
        )
        self._best = matches.compress(ranks < self._depths[matches[0]], axis=1)
        self._top_estimates = _pack_sort_keys(
            self._best[0], self._best[1].astype(np.float32)
        )
        self._seen += sizes.sum()

    def listed(self) -> pa.RecordBatch:
        rows, scores, doc_ids, lengths = self._best
        is_cutoff = (np.diff(rows, append=-1) != 0) & (self._seen > self._depths[rows])
        columns = [np.int32(rows), scores, doc_ids, lengths, is_cutoff]
        return pa.record_batch(
            columns, ["query", "score", "doc_id", "length", "is_cut"]
        )

    def _prospects(self, shards: Sequence[_Shard]) -> tuple[np.ndarray, np.ndarray]:
        """Return the mean common-term score and the score upper bound per shard and query."""
        terms, columns = _unique_with_inverse(
            np.concatenate([shard.common for shard in shards])
        )
        shard_indices = np.repeat(
            np.arange(len(shards)), [len(shard.common) for shard in shards]
        )
        term_stats = np.zeros((2, len(shards), len(terms)), np.float32)
        term_stats[:, shard_indices, columns] = np.hstack(
            [(shard.means, shard.peaks) for shard in shards]
        )
        queries = np.arange(len(self._depths))
        means, bounds = sums = np.zeros((2, len(shards), len(queries)), np.float32)
        for chunk in _chunk_slices(len(terms), len(queries), _CELLS_AT_ONCE):
            sums += term_stats[..., chunk] @ self._asked.marks(
                terms[chunk], queries
            ).astype(np.float32)
        bounds += np.array([[shard.rare_ceiling] for shard in shards])
        return means, np.minimum(bounds, [[shard.ceiling] for shard in shards])

    def _screen(
        self, shard: _Shard, rows: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield (query, document, estimated score) arrays for a shard's top-k candidates."""
        if not len(rows):
            return
        for chunk in _chunk_slices(
            len(rows), shard.rough.cells_per_query, _CELLS_AT_ONCE
        ):
            scores = shard.rough.scores(self._asked, rows[chunk])
            has_hits = scores.max(axis=1) >= self._floors[rows[chunk]]
            if has_hits.any():
                yield self._hits(shard, rows[chunk][has_hits], scores[has_hits])

    def _hits(
        self, shard: _Shard, rows: np.ndarray, scores: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        depths = self._depths[rows]
        is_hit = scores >= self._floors[rows, None]
        if np.count_nonzero(is_hit) > 2 * depths.sum():
            full = np.flatnonzero(depths <= len(shard))
            self._raise_floors(rows[full], np.sort(scores, axis=1)[full, -depths[full]])
            is_hit = scores >= self._floors[rows, None]
        if np.count_nonzero(is_hit) > 2 * depths.sum():
            tied = np.flatnonzero(is_hit.sum(axis=1) > 2 * depths)
            docs = np.flatnonzero(is_hit[tied].any(axis=0))
            exact_scores = shard.exact(docs).scores(self._asked, rows[tied])
            is_hit[np.ix_(tied, docs)] = _top_k_mask(exact_scores, depths[tied])
        hit_rows, docs = _nonzero_indices(is_hit)
        estimates = scores[hit_rows, docs]

        keys = np.concatenate(
            (self._top_estimates, _pack_sort_keys(rows[hit_rows], estimates))
        )
        keys.sort(kind="stable")
        kth_indices = keys.searchsorted(rows + 1 << 32) - depths
        is_full = kth_indices >= keys.searchsorted(rows << 32)
        self._raise_floors(
            rows[is_full], keys[kth_indices[is_full]].astype(np.uint32).view(np.float32)
        )
        self._top_estimates = keys
        return rows[hit_rows], docs, estimates

    def _raise_floors(self, rows: np.ndarray, kth_scores: np.ndarray) -> None:
        # Each term, and each step in computing its weight, can add a relative rounding error of
        # 2 ** -24 to an estimate or bound, and weights are rounded to whole score units. The
        # thresholds allow for twice that error on either side.
        tolerance = 4 * (self._sizes[rows] + 16)
        thresholds = kth_scores * (1 - tolerance * 2.0**-24) - tolerance
        self._floors[rows] = np.maximum(self._floors[rows], thresholds)

    def _settle(
        self, shard: _Shard, rows: np.ndarray, docs: np.ndarray, estimates: np.ndarray
    ) -> np.ndarray:
        """Return query, exact score, id and length for candidates that still meet the threshold."""
        is_candidate = estimates >= self._floors[rows]
        rows = rows[is_candidate]
        docs = docs[is_candidate]
        if not len(rows):
            return np.empty((4, 0), np.int64)
        (queries, query_indices), (unique_docs, doc_indices) = _unique_with_inverse(
            rows
        ), _unique_with_inverse(docs)
        scores = (
            shard.exact(unique_docs)
            .scores(self._asked, queries)[query_indices, doc_indices]
            .astype(np.int64)
        )
        return np.array((rows, scores, shard.doc_ids[docs], shard.lengths[docs]))


def _shard_column_dtypes(corpus: CorpusStatistics) -> dict[str, np.dtype | str]:
    """Map each binary column of a stored shard to the dtype of the array it encodes."""
    by_doc = {
        "doc_ids": "<i8",
        "lengths": "<i8",
        "weights": "<f4",
        "rare_weights": "<f4",
    }
    by_term = {"common": corpus.id_type, "means": "<f4", "peaks": "<f4"}
    rare = {"docs": "<u2", "terms": corpus.id_type, "counts": corpus.count_type}
    return by_doc | by_term | rare | {"cells": "u1"}


def _serialize_shard(
    entries: pa.RecordBatch, corpus: CorpusStatistics, outlier_fraction: float
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Return the entries as one shard row, plus a mask of outliers deferred to another shard."""
    (postings, _), lengths = (
        _unpack_postings(entries, corpus),
        entries["length"].to_numpy(),
    )
    lists = term_lists(postings, len(entries))
    rare_weights = np.bincount(
        lists.rare.docs, _weights(lists.rare, lengths, corpus), len(entries)
    )
    keep_mask = rare_weights <= np.quantile(
        rare_weights, 1 - outlier_fraction, method="higher"
    )
    common, table, rare = lists = lists.only(keep_mask)
    weights = _compute_table_weights(lists, lengths[keep_mask], corpus, np.float32)
    columns = {
        "doc_ids": entries["doc_id"].to_numpy()[keep_mask],
        "lengths": lengths[keep_mask],
        "weights": entries["weight"].to_numpy()[keep_mask],
        "rare_weights": rare_weights[keep_mask],
        "common": common,
        "means": weights.mean(axis=0),
        "peaks": weights.max(axis=0),
        "cells": np.frombuffer(pa.compress(table.tobytes(), "zstd"), np.uint8),
        **rare._asdict(),
    }
    row = {
        name: [columns[name].astype(dtype).tobytes()]
        for name, dtype in _shard_column_dtypes(corpus).items()
    }
    return pa.record_batch(row), ~keep_mask


def _unpack_postings(
    entries: pa.RecordBatch, corpus: CorpusStatistics
) -> tuple[Postings, np.ndarray]:
    terms, offsets = unpack_token_ids(entries["terms"], corpus.id_type)
    counts, _ = unpack_token_ids(entries["counts"], corpus.count_type)
    return (
        Postings(np.repeat(np.arange(len(entries)), np.diff(offsets)), terms, counts),
        offsets,
    )


def _weights(
    postings: Postings,
    lengths: np.ndarray,
    corpus: CorpusStatistics,
    dtype: type = np.float64,
) -> np.ndarray:
    """Return each posting's BM25 contribution to a query containing its term, in score units."""
    idf = corpus.idf.take(postings.terms)
    length_norm = _bm25_length_norm(lengths, corpus).take(postings.docs)
    return _compute_bm25_weights(
        postings.counts, idf, length_norm, np.empty(len(idf), dtype)
    )


def _compute_table_weights(
    lists: TermLists, lengths: np.ndarray, corpus: CorpusStatistics, dtype: type
) -> np.ndarray:
    """Compute :func:`_weights` for the dense table, in row chunks that fit in the CPU cache."""
    idf = corpus.idf.take(lists.common)
    length_norm = _bm25_length_norm(lengths, corpus)[:, None]
    weights = np.empty(lists.table.shape, dtype)
    for chunk in _chunk_slices(*weights.shape, _HITS_PER_BATCH):
        _compute_bm25_weights(
            lists.table[chunk], idf, length_norm[chunk], weights[chunk]
        )
    return weights


def _bm25_length_norm(lengths: np.ndarray, corpus: CorpusStatistics) -> np.ndarray:
    return K1 * (1 - B + B * lengths / corpus.mean_length)


def _compute_bm25_weights(
    counts: np.ndarray, idf: np.ndarray, length_norm: np.ndarray, out: np.ndarray
) -> np.ndarray:
    counts = counts.astype(out.dtype)
    np.multiply(idf.astype(out.dtype, copy=False), counts, out=out)
    out *= (K1 + 1) / SCORE_UNIT
    counts += length_norm.astype(out.dtype, copy=False)
    out /= counts
    return np.rint(out, out=out)


def _fit_topic_centroids(tokens: DataFrame, corpus: CorpusStatistics) -> np.ndarray:
    """Fit one unit-length centroid per topic by k-means on the term sets of sampled documents."""

    def extract_distinct_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "ids", _COUNTING_BYTES):
            docs, terms, _ = count_terms(
                *unpack_token_ids(batch["ids"], corpus.id_type)
            )
            yield pa.record_batch(
                {"terms": to_binary_array(terms, lengths_to_offsets(np.bincount(docs)))}
            )

    sample = tokens.select("ids").sample(
        min(1.0, _TOPIC_SAMPLE_DOCS / tokens.count()), 0
    )
    sample = sample.mapInArrow(extract_distinct_terms, "terms binary").toArrow()
    terms, offsets = unpack_token_ids(sample["terms"].combine_chunks(), corpus.id_type)
    topics = np.arange(len(sample)) % _TOPICS
    for _ in range(_TOPIC_STEPS):
        centroids = np.zeros((_TOPICS, len(corpus.idf)), np.float32)
        np.add.at(
            centroids, (np.repeat(topics, np.diff(offsets)), terms), np.float32(1)
        )
        centroids /= np.maximum(np.linalg.norm(centroids, axis=1, keepdims=True), 1)
        topics = _find_nearest_centroids(centroids, terms, offsets)
    return centroids


def _find_nearest_centroids(
    centroids: np.ndarray, terms: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    terms = terms.astype(np.intp)
    return np.argmax(
        [np.add.reduceat(centroid.take(terms), offsets[:-1]) for centroid in centroids],
        axis=0,
    )


def _pack_sort_keys(rows: np.ndarray, estimates: np.ndarray) -> np.ndarray:
    """Pack and sort (query, estimate) keys. Non-negative floats sort like their bit patterns."""
    return np.sort(rows << 32 | estimates.view(np.uint32))


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup index entries into batches of about ``target_bytes`` bytes."""
    buffered, buffered_bytes = [], 0
    for batch in split_batches(batches, "terms", _COUNTING_BYTES):
        buffered.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= target_bytes:
            combined = pa.concat_batches(buffered)
            buffered = []
            buffered_bytes = 0
            yield combined
    if buffered:
        combined = pa.concat_batches(buffered)
        buffered = []
        yield combined


def _partition_into_shards(
    entries: pa.RecordBatch, shard_bytes: int, id_type: np.dtype
) -> list[np.ndarray]:
    """Group row indices into shards of a single topic and similar weight.

    Shards are ordered by descending maximum weight, and the rows within each by ``doc_id``.
    """
    doc_ids, topics, weights = (
        entries[name].to_numpy() for name in ("doc_id", "topic", "weight")
    )
    sizes = (
        pc.binary_length(entries["terms"]).to_numpy()
        // id_type.itemsize
        * _POSTING_BYTES
    )
    sizes, order = np.maximum(sizes, shard_bytes // SHARD_DOCS), np.lexsort(
        (-weights, topics)
    )
    runs = np.split(order, find_run_starts(topics[order])[1:])
    shards = [
        run[start:stop]
        for run in runs
        for start, stop in iter_chunk_ranges(sizes[run], shard_bytes)
    ]
    shards.sort(key=lambda rows: -weights[rows[0]])
    return [rows[np.argsort(doc_ids[rows])] for rows in shards]


def _nonzero_indices(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of true entries. Faster than ``np.nonzero``."""
    flat_indices = np.flatnonzero(mask)
    rows = flat_indices // mask.shape[1]
    return rows, flat_indices - rows * mask.shape[1]


def _unique_with_inverse(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique values and inverse indices of an array of small non-negative integers."""
    is_present = np.bincount(values) > 0
    unique = np.flatnonzero(is_present)
    value_to_index = np.empty(len(is_present), np.intp)
    value_to_index[unique] = np.arange(len(unique))
    return unique, value_to_index.take(values)


def _chunk_slices(rows: int, width: int, max_cells: int) -> Iterator[slice]:
    """Split rows evenly into slices of up to about ``max_cells`` cells, and at least one row."""
    num_chunks = min(rows, 1 + rows * width // max_cells)
    return (
        slice(rows * i // num_chunks, rows * (i + 1) // num_chunks)
        for i in range(num_chunks)
    )


def _top_k_mask(scores: np.ndarray, depths: np.ndarray) -> np.ndarray:
    """Return a mask of the top ``depths[i]`` scores in each row ``i``. Ties go to earlier columns."""
    thresholds = np.take_along_axis(np.sort(scores, axis=1), -depths[:, None], axis=1)
    is_above = scores > thresholds
    is_tied = scores == thresholds
    remaining = depths[:, None] - is_above.sum(axis=1, keepdims=True)
    return is_above | is_tied & (is_tied.cumsum(axis=1, dtype=np.int32) <= remaining)


def _merged(results: pa.Table, num_queries: int) -> Iterator[Ranking]:
    query_indices, scores, doc_ids, lengths, is_cutoff = (
        column.to_numpy() for column in results.columns
    )
    by_query = np.argsort(query_indices, kind="stable")
    for start, stop in pairwise(
        lengths_to_offsets(np.bincount(query_indices, minlength=num_queries))
    ):
        rows = by_query[start:stop]
        rows = rows[np.lexsort((doc_ids[rows], -scores[rows]))]
        cutoffs = np.flatnonzero(is_cutoff[rows])
        rows = rows[: cutoffs[0] + 1] if len(cutoffs) else rows
        yield Ranking(scores[rows], doc_ids[rows], lengths[rows], not len(cutoffs))
