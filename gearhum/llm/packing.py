"""Pack documents into training sequences so that lexically related ones share a context window.

1. Documents are tokenised once and materialized. Their token ids also serve as search terms.
2. A single aggregation computes corpus-wide BM25 statistics, with at most one row per token id.
   Per-document term frequencies are stored as index shards, and searches read only those shards.
3. A batch of seed documents queries all index shards. Each seed's window is filled in turn with
   its best unused matches, and the search is repeated if those are exhausted. Any remainder of
   the last document seeds a later window.
4. When the unused documents run out, the pending remainders are matched against each other. Data
   that fits in one shard, whether these remainders or a small corpus, is packed by a single task.

Only the last sequence can be partially filled. Every seed is scored against every unused document,
so compute is quadratic in corpus size, while memory usage is independent of it.
"""

from collections.abc import Collection, Iterator
from contextlib import ExitStack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gearhum.llm.arrays import (
    to_binary_array,
    flatten_lists,
    lengths_to_offsets,
    with_memory_release,
    split_batches,
)
from gearhum.llm.bpe import SLICE_BYTES, BpeCodec
from gearhum.llm.documents import select_document_texts
from gearhum.llm.retrieval import (
    SCORE_UNIT,
    SHARD_DOCS,
    Bm25Index,
    CorpusStatistics,
    Query,
    Ranking,
    compute_corpus_statistics,
    count_terms,
    unpack_token_ids,
    build_index_entries,
    build_index_shards,
    build_queries,
    search_shards,
    term_lists,
)
from gearhum.storage.scratch import materialized, scratch_folder, staged

# A chunk's ``position`` is its global token offset: the total length of all preceding chunks.
_PLACEMENT_COLUMNS = ["doc_id", "start", "length", "position", "bm25"]
_PLACEMENT_SCHEMA = "doc_id long, start long, length long, position long, bm25 double"

_SEQUENCE_BITS = 32
_WIDENED_BYTES = 1 << 20
_BATCH_SEEDS = 1024
# Each batch leaves one remainder per seed, so use smaller batches for a small corpus.
_WINDOWS_PER_SEED = 8
# Once this many chunks are buffered, flush them and drop their documents from the staged index.
_HELD_PIECES = 1 << 16
# Spark combines small files into partitions, which balances tasks better than splitting large ones.
_FILES_PER_TASK = 6
# Write options for data that every batch rereads. A shard is one large row, so the row group size
# is checked after each row.
_READ_OPTIMIZED_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(4 << 20),
    "parquet.page.size.row.check.min": "1",
}


def pack_documents(
    docs: DataFrame,
    codec: BpeCodec,
    eos_id: int,
    window: int = 2048,
    shard_tokens: int = 1 << 21,
) -> DataFrame:
    """Append ``eos_id`` to each tokenised document and split it into chunks assigned to sequences.

    Each chunk holds ``length`` token ids of its document, beginning at ``start`` and stored in
    ``ids`` as little-endian 32-bit integers. ``offset`` is its position in the sequence, and
    ``bm25`` is its retrieval score, or null for a seed. A seed queries the unused documents in all
    shards with every term in its full text. Ties go to the smaller ``doc_id``. ``sequence_id``
    increases in packing order, and its upper 32 bits index blocks of about ``shard_tokens`` tokens.

    Null or empty text produces only ``eos_id``, and long text spans as many sequences as needed.
    Null and duplicate ids are handled as in :func:`~gearhum.llm.documents.deduplicate_by_id`.
    Extra columns are ignored, and empty input returns an empty DataFrame.
    """
    if min(window, shard_tokens) < 1 or not 0 <= eos_id < codec.size:
        raise ValueError("sizes must be positive, and end_id must be in the vocabulary")
    id_type = np.dtype("<u2" if codec.size <= 1 << 16 else "<u4")
    tokens = materialized(
        _tokenize_texts(select_document_texts(docs), codec, eos_id, id_type)
    )
    stats = compute_corpus_statistics(tokens, codec.size, id_type)
    placements = _Packer(tokens, stats, window, shard_tokens).places()

    def upcast_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "ids", _WIDENED_BYTES):
            ids, offsets = unpack_token_ids(batch["ids"], id_type)
            uint32_ids = to_binary_array(ids.astype("<u4"), offsets)
            yield batch.drop_columns("ids").append_column("ids", uint32_ids)

    id_bytes = id_type.itemsize
    block_tokens = -(-shard_tokens // window) * window
    base_sequence_id = F.shiftleft(
        F.expr(f"position DIV {block_tokens}"), _SEQUENCE_BITS
    )
    chunks = placements.join(
        tokens.withColumnRenamed("length", "doc_tokens"), "doc_id"
    ).select(
        "doc_id",
        "start",
        "length",
        "doc_tokens",
        (base_sequence_id + F.expr(f"position % {block_tokens} DIV {window}")).alias(
            "sequence_id"
        ),
        (F.col("position") % window).alias("offset"),
        "bm25",
        F.expr(f"substring(ids, start * {id_bytes} + 1, length * {id_bytes})").alias(
            "ids"
        ),
    )
    return chunks.mapInArrow(with_memory_release(upcast_ids), chunks.schema)


def assemble_sequences(chunks: DataFrame) -> DataFrame:
    """Return each sequence's ordered ``doc_ids``, chunk ``lengths`` and concatenated ``ids``."""
    sorted_chunks = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    sequences = chunks.groupBy("sequence_id").agg(sorted_chunks.alias("pieces"))
    return sequences.select(
        "sequence_id",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.length").alias("lengths"),
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
    )


class _Packer:
    """Assigns chunk positions. Executors score documents; only the top matches reach the driver."""

    def __init__(
        self, tokens: DataFrame, stats: CorpusStatistics, window: int, shard_tokens: int
    ):
        self._spark = tokens.sparkSession
        self._tokens = tokens
        self._corpus = stats
        self._window = window
        self._shard_tokens = shard_tokens
        self._location = str(scratch_folder(self._spark) / "places")
        self._position, self._pieces = 0, []
        self._used: set[int] = set()
        # Start offset of each split document's remainder, and lengths of those queued as seeds.
        self._starts: dict[int, int] = {}
        self._waiting: dict[int, int] = {}
        # Ids and lengths of the next unused documents, prefetched as seeds.
        self._upcoming: list[tuple[int, int]] = []

    def places(self) -> DataFrame:
        remaining, prev_position = self._tokens, None
        weight = F.greatest("length", F.lit(self._shard_tokens // SHARD_DOCS))
        while self._position != prev_position:
            prev_position = self._position
            size = remaining.agg(F.sum(weight)).first()[0] or 0
            if size > self._shard_tokens:
                seed_count = min(
                    _BATCH_SEEDS, 1 + size // (self._window * _WINDOWS_PER_SEED)
                )
                remaining = self._fill_across_shards(
                    remaining, seed_count, -(-size // self._shard_tokens)
                )
        tail = _pack_in_single_task(
            remaining, self._starts, self._position, self._corpus, self._window
        )
        return (
            tail.union(self._spark.read.parquet(self._location))
            if self._position
            else tail
        )

    def _fill_across_shards(
        self, tokens: DataFrame, seed_count: int, n_shards: int
    ) -> DataFrame:
        """Fill windows until unused documents run out, and return those with unpacked tokens."""
        n_tasks = min(n_shards, self._spark.sparkContext.defaultParallelism)
        n_files = n_tasks * min(n_shards // n_tasks, _FILES_PER_TASK)

        def stage_index(entries: DataFrame) -> DataFrame:
            shards = build_index_shards(
                entries.coalesce(n_tasks), self._corpus, self._shard_tokens
            )
            return index_stack.enter_context(staged(shards, _READ_OPTIMIZED_OPTIONS))

        with ExitStack() as pool_stack, ExitStack() as index_stack:
            entries = build_index_entries(tokens, self._corpus, n_files)
            pool = pool_stack.enter_context(staged(entries, _READ_OPTIMIZED_OPTIONS))
            index = stage_index(pool)
            while seeds := self._next_seeds(pool, seed_count):
                # Build queries first, since compacting the pool drops seeds that are remainders.
                seed_entries = pool.filter(
                    f"doc_id IN ({', '.join(f'{doc_id}L' for doc_id, _ in seeds)})"
                )
                queries = build_queries(seed_entries, self._corpus.id_type)
                if len(self._pieces) >= _HELD_PIECES:
                    index_stack.close()
                    with pool_stack.pop_all():
                        pool = pool_stack.enter_context(
                            staged(self._unused(pool), _READ_OPTIMIZED_OPTIONS)
                        )
                    index = stage_index(pool)
                    self._store_pieces()
                    # Spark keeps the broadcasts of past searches until they are garbage-collected.
                    self._spark.sparkContext._jvm.System.gc()
                if not self._fill_batch(index, seeds, queries, n_tasks):
                    break
            # Safe to collect: apart from one seed, too few documents remain to fill a window.
            unused_ids = [
                row.doc_id for row in self._unused(pool).select("doc_id").collect()
            ]
        remaining = _filter_by_doc_ids(
            self._tokens, [*self._waiting, *unused_ids], "semi"
        )
        self._waiting, self._upcoming = {}, []
        self._store_pieces()
        return materialized(remaining)

    def _next_seeds(self, pool: DataFrame, count: int) -> list[tuple[int, int]]:
        n_needed = max(0, count - len(self._waiting))
        self._upcoming = [seed for seed in self._upcoming if seed[0] not in self._used]
        if len(self._upcoming) < n_needed:
            unused = self._unused(pool).select("doc_id", "length")
            self._upcoming = unused.orderBy("doc_id").take(n_needed + count)
        return [*self._waiting.items(), *self._upcoming[:n_needed]]

    def _fill_batch(
        self,
        index: DataFrame,
        seeds: list[tuple[int, int]],
        queries: dict[int, Query],
        n_tasks: int,
    ) -> bool:
        """Fill each seed's window in order. Return False if the unused documents run out."""

        def fetch_rankings(docs: list[int]) -> dict[int, Ranking]:
            query_batch = [queries[doc_id] for doc_id in docs]
            results = search_shards(
                index, query_batch, self._corpus, n_tasks, self._window, self._used
            )
            return dict(zip(docs, results, strict=True))

        rankings, last_search_idx = fetch_rankings([doc_id for doc_id, _ in seeds]), 0
        for i, (seed, length) in enumerate(seeds):
            while (selected := self._choose(seed, length, rankings[seed])) is None:
                if rankings[seed].is_whole:
                    return False
                # Rankings stay valid as documents are used, so refresh only the depleted ones.
                lookahead, last_search_idx = (
                    seeds[i + 1 :][: 2 * (i - last_search_idx)],
                    i,
                )
                depleted = (
                    entry[0]
                    for entry in lookahead
                    if self._runs_short(*entry, rankings[entry[0]])
                )
                rankings |= fetch_rankings([seed, *depleted])
            for match in selected:
                self._place(*match)
        return True

    def _runs_short(self, seed: int, length: int, ranking: Ranking) -> bool:
        n_used = len(self._used.intersection(ranking.doc_ids.tolist()))
        return (
            2 * n_used > len(ranking.doc_ids)
            or self._choose(seed, length, ranking) is None
        )

    def _choose(
        self, seed: int, length: int, ranking: Ranking
    ) -> list[tuple[int, int, float | None]] | None:
        """Return the seed and the top unused matches that fill its window, or None if too few."""
        if seed in self._used and seed not in self._waiting:
            return []
        selected = [(seed, length, None)]
        capacity = (self._starts.get(seed, 0) - length) % self._window
        for rank, doc_id in enumerate(ranking.doc_ids.tolist()):
            if capacity <= 0:
                break
            if doc_id != seed and doc_id not in self._used:
                length = int(ranking.lengths[rank])
                selected.append((doc_id, length, ranking.scores[rank] * SCORE_UNIT))
                capacity -= length - self._starts.get(doc_id, 0)
        return None if capacity > 0 else selected

    def _place(self, doc_id: int, length: int, score: float | None) -> None:
        start = self._starts.pop(doc_id, 0)
        self._waiting.pop(doc_id, None)
        self._used.add(doc_id)
        while start < length:
            offset = self._position % self._window
            size = min(self._window - offset, length - start)
            if score is not None and not offset and size < self._window:
                self._starts[doc_id], self._waiting[doc_id] = start, length
                return
            self._pieces.append(
                (doc_id, start, size, self._position, score if offset else None)
            )
            start, self._position = start + size, self._position + size

    def _unused(self, pool: DataFrame) -> DataFrame:
        return _filter_by_doc_ids(pool, self._used, "anti") if self._used else pool

    def _store_pieces(self) -> None:
        """Flush buffered chunks and clear the used ids, which must already be out of the pool."""
        if self._pieces:
            *int_columns, scores = zip(*self._pieces, strict=True)
            columns = [*map(pa.array, int_columns), pa.array(scores, pa.float64())]
            placements = self._spark.createDataFrame(
                pa.table(columns, _PLACEMENT_COLUMNS)
            )
            placements.write.mode("append").parquet(self._location)
        self._pieces, self._used = [], set()


def _filter_by_doc_ids(
    tokens: DataFrame, doc_ids: Collection[int], how: str
) -> DataFrame:
    id_table = pa.table({"doc_id": pa.array(list(doc_ids), pa.int64())})
    return tokens.join(
        F.broadcast(tokens.sparkSession.createDataFrame(id_table)), "doc_id", how
    )


def _pack_in_single_task(
    tokens: DataFrame,
    starts: dict[int, int],
    position: int,
    stats: CorpusStatistics,
    window: int,
) -> DataFrame:
    """Compute placements, starting at ``position``, for documents that fit in a single index."""

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("doc_id")
        ids, offsets = unpack_token_ids(shard["ids"].combine_chunks(), stats.id_type)
        doc_starts = np.array(
            [starts.get(doc_id, 0) for doc_id in shard["doc_id"].to_pylist()]
        )
        doc_terms = term_lists(count_terms(ids, offsets), len(shard))
        index = Bm25Index(doc_terms, np.diff(offsets), stats)
        lengths = np.diff(offsets) - doc_starts
        *int_columns, scores = zip(
            *_pack_windows(index, lengths.tolist(), window), strict=True
        )
        doc_idx, start, length = map(np.array, int_columns)
        return pa.table(
            {
                "doc_id": shard["doc_id"].take(doc_idx),
                "start": doc_starts[doc_idx] + start,
                "length": length,
                "position": position + lengths_to_offsets(length)[:-1],
                "bm25": pa.array(scores, pa.float64()),
            }
        )

    return (
        tokens.withColumn("shard", F.lit(0))
        .groupBy("shard")
        .applyInArrow(pack_shard, _PLACEMENT_SCHEMA)
    )


def _pack_windows(
    index: Bm25Index, lengths: list[int], window: int
) -> Iterator[tuple[int, int, int, float | None]]:
    """Yield (document index, start, length, score) for each chunk of a shard, in packing order."""
    used = np.zeros(len(lengths), bool)
    capacity = window
    scores = None
    for _ in lengths:
        doc_idx = int(used.argmin() if capacity == window else scores.argmax())
        used[doc_idx], start, is_seed = True, 0, False
        while start < lengths[doc_idx]:
            length = min(capacity, lengths[doc_idx] - start)
            is_seed = capacity == window
            yield doc_idx, start, length, None if is_seed else scores[doc_idx]
            start = start + length
            capacity = capacity - length or window
        if is_seed:
            scores = np.where(used, -np.inf, index.scores_like(doc_idx) * SCORE_UNIT)
        scores[doc_idx] = -np.inf


def _tokenize_texts(
    texts: DataFrame, codec: BpeCodec, eos_id: int, id_type: np.dtype
) -> DataFrame:
    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", SLICE_BYTES):
            ids, offsets = flatten_lists(codec.encode(batch["text"]))
            ids = np.insert(ids.to_numpy().astype(id_type), offsets[1:], eos_id)
            offsets += np.arange(len(offsets))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "length": np.diff(offsets),
                    "ids": to_binary_array(ids, offsets),
                }
            )

    return texts.mapInArrow(
        with_memory_release(tokenize), "doc_id long, length long, ids binary"
    )
