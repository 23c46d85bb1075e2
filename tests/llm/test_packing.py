import math
import zlib
from collections import Counter, defaultdict
from unittest.mock import Mock, call

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from gearhum.llm import arrays, packing, retrieval
from gearhum.llm.bpe import BpeCodec, get_tokenizer_path
from gearhum.llm.packing import assemble_sequences, pack_documents
from gearhum.llm.queries import END_ID, TOKENIZER, pack_by_retrieval
from gearhum.storage.scratch import materialized
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_prose,
    read_document_texts,
    make_dirty_documents,
)


@pytest.fixture(scope="module")
def codec():
    return BpeCodec(get_tokenizer_path(TOKENIZER))


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(TOKENIZER)))
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        END_ID,
    ]


def check_sequence_lengths(pieces, expected):
    """Assert that the pieces cover the documents and sequences without gaps or overlaps."""
    doc_lengths = Counter()
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert piece.start == doc_lengths[piece.doc_id]
        assert piece.doc_tokens == len(expected[piece.doc_id])
        doc_lengths[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert doc_lengths == {n: len(ids) for n, ids in expected.items()}
    return sorted(sequence_lengths.values())


def build_document_index(spark, ids):
    """Return corpus statistics and materialized index entries for per-document token IDs."""
    lengths = [*map(len, ids)]
    packed_ids = [np.array(doc, "<u2").tobytes() for doc in ids]
    table = pa.table({"doc_id": range(len(ids)), "length": lengths, "ids": packed_ids})
    tokens_df = spark.createDataFrame(table).coalesce(1)
    corpus = retrieval.compute_corpus_statistics(tokens_df, 512, np.dtype("<u2"))
    return corpus, materialized(retrieval.build_index_entries(tokens_df, corpus, 2))


def test_packs_each_token_once_and_fills_all_but_one_sequence(
    spark, small_data, ids_of
):
    expected = {n: ids_of(text) for n, text in read_document_texts(small_data).items()}
    pieces = pack_by_retrieval(spark, small_data).collect()
    assert set(check_sequence_lengths(pieces, expected)[1:]) == {2048}
    for piece in pieces:
        ids = expected[piece.doc_id][piece.start : piece.start + piece.length]
        assert piece.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())


def test_each_seed_selects_unused_documents_with_highest_bm25(spark, codec, ids_of):
    texts = [generate_prose(n, 5 + n % 7, "abc") for n in range(40)]
    terms = [Counter(ids_of(text)) for text in texts]
    doc_freq = Counter(t for counts in terms for t in counts)
    mean_length = np.mean([c.total() for c in terms])

    def bm25(seed, doc):
        length_norm = 1.2 * (0.25 + 0.75 * terms[doc].total() / mean_length)
        idf = {
            t: math.log(1 + (40 - doc_freq[t] + 0.5) / (doc_freq[t] + 0.5))
            for t in terms[seed]
        }
        return sum(
            idf[t] * terms[doc][t] * 2.2 / (terms[doc][t] + length_norm) for t in idf
        )

    pieces = pack_documents(make_documents(spark, texts), codec, END_ID, window=64)
    unused = set(range(40))
    for piece in pieces.orderBy("sequence_id", "offset").collect():
        if piece.offset == 0:
            seed = piece.doc_id
        else:
            assert piece.bm25 == pytest.approx(bm25(seed, piece.doc_id))
            assert piece.bm25 == pytest.approx(max(bm25(seed, doc) for doc in unused))
        unused.discard(piece.doc_id)


def test_terms_match_regardless_of_term_frequency():
    ids = [[1, 2], [1] * 256 + [3], [1] * 255 + [2] * 300, [3]]
    lengths = np.array([*map(len, ids)])
    id_type = np.dtype("<u2")
    corpus = retrieval.CorpusStatistics(
        np.arange(4.0), lengths.mean(), id_type, id_type
    )
    terms = retrieval.count_terms(
        np.concatenate(ids).astype(id_type), arrays.lengths_to_offsets(lengths)
    )
    index = retrieval.Bm25Index(retrieval.term_lists(terms, 4), lengths, corpus)

    counts = np.array([np.bincount(doc, minlength=4) for doc in ids])
    length_norm = 1.2 * (0.25 + 0.75 * lengths[:, None] / corpus.mean_length)
    expected = (counts > 0) @ np.rint(
        corpus.idf * counts * 2.2 / (counts + length_norm) * 2**30
    ).T
    assert [index.scores_like(doc).tolist() for doc in range(4)] == expected.tolist()


def test_seeds_find_top_matches_across_shards(spark, codec, ids_of, monkeypatch):
    texts = [generate_prose(n % 50, 5 + n % 50 % 7, "abc") for n in range(60)]
    terms = [Counter(ids_of(text)) for text in texts]
    doc_freq = Counter(t for counts in terms for t in counts)
    mean_length = np.mean([c.total() for c in terms])
    idf = {
        t: math.log(1 + (60 - count + 0.5) / (count + 0.5))
        for t, count in doc_freq.items()
    }

    def bm25(seed, doc):
        length_norm = 1.2 * (0.25 + 0.75 * terms[doc].total() / mean_length)
        return sum(
            idf[t] * terms[doc][t] * 2.2 / (terms[doc][t] + length_norm)
            for t in terms[seed]
        )

    def pack_and_collect(docs):
        pieces = pack_documents(docs, codec, END_ID, window=96, shard_tokens=150)
        return pieces.orderBy("sequence_id", "offset").collect()

    pieces = pack_and_collect(make_documents(spark, texts))
    unused = set(range(60))
    assert set(
        check_sequence_lengths(pieces, dict(enumerate(map(ids_of, texts))))[1:]
    ) == {96}
    for piece in pieces:
        if piece.offset == 0:
            seed = piece.doc_id
        else:
            assert piece.bm25 == pytest.approx(bm25(seed, piece.doc_id))
            candidates = [
                (-round(bm25(seed, doc), 9), doc) for doc in unused | {piece.doc_id}
            ]
            assert piece.doc_id == min(candidates)[1]
        unused.discard(piece.doc_id)

    # Search results are exhausted immediately, and the stored index shrinks during packing.
    monkeypatch.setattr(retrieval, "_MATCHES_PER_SEARCH", 1)
    monkeypatch.setattr(packing, "_HELD_PIECES", 20)
    assert pack_and_collect(make_documents(spark, texts).repartition(3)) == pieces


def test_search_uses_only_term_counts_and_ranks_across_topics(
    spark, codec, ids_of, monkeypatch
):
    texts = [
        generate_prose(n % 90, 5 + n % 90, ("abc", "rstu", "aeinr")[n % 3])
        for n in range(120)
    ]
    ids = [np.array(ids_of(text), "<u2") for text in texts]
    id_type = np.dtype("<u2")
    rows = [(n, len(doc), doc.tobytes()) for n, doc in enumerate(ids)]
    tokens_df = spark.createDataFrame(rows, "doc_id long, length long, ids binary")
    corpus = retrieval.compute_corpus_statistics(tokens_df, codec.size, id_type)
    entries = materialized(retrieval.build_index_entries(tokens_df, corpus, 2))
    queries = retrieval.build_queries(entries, id_type)
    assert (
        "ids" not in entries.columns
        and len({query.topic for query in queries.values()}) > 2
    )
    terms = [Counter(doc.tolist()) for doc in ids]

    def bm25(seed, doc):
        length_norm = 1.2 * (0.25 + 0.75 * len(ids[doc]) / corpus.mean_length)
        shared_terms = [
            (corpus.idf[t], count)
            for t, count in terms[doc].items()
            if t in terms[seed]
        ]
        return sum(
            round(idf * count * 2.2 / (count + length_norm) * 2**30)
            for idf, count in shared_terms
        )

    monkeypatch.setattr(retrieval, "_MATCHES_PER_SEARCH", 120 * 2 * 10)
    rankings = retrieval.search(entries, list(queries.values()), corpus, 2000, 2, 120)
    for n, (seed, ranking) in enumerate(zip(queries, rankings, strict=True)):
        actual = list(
            zip(-ranking.scores, ranking.doc_ids, ranking.lengths, strict=True)
        )
        expected = sorted((-bm25(seed, doc), doc, len(ids[doc])) for doc in range(120))
        assert len(actual) >= (10 if n else 120) and actual == expected[: len(actual)]
        assert ranking.is_whole == (n == 0)


def test_search_prunes_shards_with_low_score_upper_bound(spark, monkeypatch):
    ids = [range(n, n + 200) for n in range(20)] + [[n % 200] for n in range(400)]
    corpus, entries = build_document_index(spark, ids)

    class LongDocumentIndex(retrieval.Bm25Index):
        def __init__(self, postings, lengths, *args):
            assert lengths.max() > 1
            super().__init__(postings, lengths, *args)

    monkeypatch.setattr(retrieval, "Bm25Index", LongDocumentIndex)
    monkeypatch.setattr(retrieval, "_MATCHES_PER_SEARCH", 1)
    query = retrieval.Query(np.arange(200, dtype="<u2"), 0)
    (ranking,) = retrieval.search(entries, [query], corpus, 800, 1, 5)
    assert ranking.doc_ids.tolist() == [0, 1, 2, 3, 4] and not ranking.is_whole


def test_search_prunes_high_weight_shards_with_disjoint_vocabulary(spark, monkeypatch):
    ids = [range(n, n + 20) for n in range(40)] + [
        range(n, n + 100) for n in range(100, 400, 5)
    ]
    corpus, entries = build_document_index(spark, ids)

    class SharedVocabularyIndex(retrieval.Bm25Index):
        def __init__(self, postings, lengths, *args):
            assert lengths.min() == 20
            super().__init__(postings, lengths, *args)

    monkeypatch.setattr(retrieval, "Bm25Index", SharedVocabularyIndex)
    query = retrieval.Query(np.arange(20, dtype="<u2"), 0)
    (ranking,) = retrieval.search(entries, [query], corpus, 800, 1, 1)
    assert ranking.doc_ids.tolist() == [0] and not ranking.is_whole


@pytest.mark.parametrize("cells_held", [5000, 1 << 25])
def test_materialized_shards_return_exact_matches_without_reindexing(
    spark, monkeypatch, cells_held
):
    rng = np.random.default_rng(1)
    # Cover three vocabularies, a few random terms, counts that overflow a byte, and duplicates.
    ids = [[*rng.integers(0, 60, 5 + n % 50) + n % 3 * 50] for n in range(900)]
    ids = [[*doc, *rng.integers(0, 512, n % 7)] for n, doc in enumerate(ids)]
    ids += [[*ids[n], *[ids[n][0]] * (250 + n)] for n in range(20)] + [ids[40]] * 80
    corpus, entries = build_document_index(spark, ids)
    queries = retrieval.build_queries(entries, corpus.id_type)
    shards = materialized(retrieval.build_index_shards(entries, corpus, 1 << 15))

    counts = np.array([np.bincount(doc, minlength=512) for doc in ids])
    length_norm = 1.2 * (
        0.25 + 0.75 * counts.sum(axis=1, keepdims=True) / corpus.mean_length
    )
    all_scores = (counts > 0) @ np.rint(
        corpus.idf * counts * 2.2 / (counts + length_norm) * 2**30
    ).T

    monkeypatch.setattr(retrieval, "term_lists", None)
    monkeypatch.setattr(retrieval, "_CELLS_HELD", cells_held)
    monkeypatch.setattr(retrieval, "_MATCHES_PER_SEARCH", 1000 * 2 * 4)
    query_batch = [queries[n] for n in range(1000)]
    for excluded in (range(0), range(0, 1000, 3), range(990)):
        remaining_ids = np.setdiff1d(range(1000), excluded)
        rankings = retrieval.search_shards(shards, query_batch, corpus, 2, 50, excluded)
        for n, (scores, ranking) in enumerate(zip(all_scores, rankings, strict=True)):
            top_ids = remaining_ids[np.argsort(-scores[remaining_ids], kind="stable")]
            top_ids = top_ids[: max(4 if n else 50, len(ranking.doc_ids))]
            assert ranking.doc_ids.tolist() == top_ids.tolist()
            assert ranking.scores.tolist() == scores[top_ids].tolist()
            assert len(top_ids) == len(remaining_ids) or not ranking.is_whole


def test_queries_across_topics_share_one_pass_per_shard(spark, monkeypatch):
    corpus, entries = build_document_index(
        spark, [range(8 * n, 8 * n + 10 + n) for n in range(40)]
    )

    class CountingIndex(retrieval.Bm25Index):
        passes = 0

        def scores(self, *args):
            # The first query returns more results, so it needs a separate pass.
            self.passes += 1
            assert self.passes <= 2
            return super().scores(*args)

    queries = retrieval.build_queries(entries, corpus.id_type)
    query_batch = [queries[n]._replace(topic=n % 8) for n in range(40)]
    monkeypatch.setattr(retrieval, "Bm25Index", CountingIndex)
    rankings = retrieval.search(entries, query_batch, corpus, 1 << 14, 1, 3)
    assert [ranking.doc_ids[0] for ranking in rankings] == list(range(40))


def test_ranking_preserves_score_differences_below_float32_precision(
    spark, monkeypatch
):
    corpus, entries = build_document_index(spark, [[n] for n in range(100)])
    corpus = corpus._replace(idf=1 + np.arange(512) * retrieval.SCORE_UNIT)
    monkeypatch.setattr(retrieval, "_MATCHES_PER_SEARCH", 1)
    query = retrieval.Query(np.arange(100, dtype="<u2"), 0)
    (ranking,) = retrieval.search(entries, [query], corpus, 40, 1, 3)
    assert ranking.doc_ids.tolist() == [99, 98, 97]
    assert ranking.scores.tolist() == [2**30 + 99, 2**30 + 98, 2**30 + 97]


def test_full_seed_batch_returns_exact_top_matches_with_bounded_result_size(spark):
    rng = np.random.default_rng(0)
    ids = [rng.integers(0, 512, 30 + n % 40, np.uint16) for n in range(2000)]
    ids += [ids[7]] * 1000
    corpus, entries = build_document_index(spark, ids)
    queries = retrieval.build_queries(entries, corpus.id_type)
    query_batch = [queries[n] for n in range(1024)]
    rankings = list(retrieval.search(entries, query_batch, corpus, 1 << 14, 2, 2048))
    assert sum(len(ranking.doc_ids) for ranking in rankings) < 250_000

    counts = np.array([np.bincount(doc, minlength=512) for doc in ids])
    length_norm = 1.2 * (
        0.25 + 0.75 * counts.sum(axis=1, keepdims=True) / corpus.mean_length
    )
    weights = np.rint(corpus.idf * counts * 2.2 / (counts + length_norm) * 2**30)
    for scores, ranking in zip((counts[:1024] > 0) @ weights.T, rankings, strict=True):
        top_ids = np.argsort(-scores, kind="stable")[: max(64, len(ranking.doc_ids))]
        assert ranking.doc_ids.tolist() == top_ids.tolist()
        assert ranking.scores.tolist() == scores[top_ids].tolist()


def test_task_releases_memory_after_last_batch(monkeypatch):
    pool = Mock()
    monkeypatch.setattr(pa, "default_memory_pool", lambda: pool.arrow)
    monkeypatch.setattr(pa, "system_memory_pool", lambda: pool.system)
    batch = pa.record_batch({"doc_id": [1]})
    results = arrays.with_memory_release(iter)([batch])
    assert next(results) is batch and not pool.mock_calls
    assert not list(results)
    assert pool.mock_calls == [
        call.arrow.release_unused(),
        call.system.release_unused(),
    ]


def test_spreads_duplicates_across_shards_and_fully_packs_edge_case_texts(
    spark, codec, ids_of
):
    texts = EDGE_CASE_TEXTS + [generate_prose(1, 20)] * 300
    expected = {n: ids_of(text) for n, text in enumerate(texts)}
    packed_df = pack_documents(
        make_documents(spark, texts), codec, END_ID, window=128, shard_tokens=2000
    )
    pieces = packed_df.orderBy("sequence_id", "offset").collect()
    assert max(check_sequence_lengths(pieces, expected)) == 128
    shard_sizes = Counter()
    expected_sequences = defaultdict(list)
    for piece in pieces:
        shard_sizes[piece.sequence_id >> 32] += piece.length
        expected_sequences[piece.sequence_id] += expected[piece.doc_id][piece.start :][
            : piece.length
        ]
    assert len(shard_sizes) > 5 and max(shard_sizes.values()) < 4000
    sequences = assemble_sequences(packed_df).select("sequence_id", "ids").collect()
    assert {
        sequence_id: np.frombuffer(ids, "<u4").tolist()
        for sequence_id, ids in sequences
    } == expected_sequences


def test_packing_deduplicates_dirty_rows_by_id_and_handles_empty_input(
    spark, codec, ids_of
):
    pieces = pack_documents(
        make_dirty_documents(spark, "the cat", "dog"), codec, END_ID
    ).collect()
    assert check_sequence_lengths(
        pieces, {1: ids_of("the cat"), 2: ids_of("dog"), 3: [END_ID]}
    ) == [6]
    assert pack_documents(make_documents(spark, []), codec, END_ID).isEmpty()
