import random
from itertools import combinations

import pytest
import xxhash

from gearhum.llm.components import connected_components
from gearhum.llm.queries import simhash_groups
from gearhum.llm.simhash import (
    find_similar_pairs,
    drop_near_duplicates,
    find_near_duplicates,
)
from gearhum.sources.literals import create_dataframe, empty_dataframe
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    index_by_id,
    make_documents,
    generate_prose,
    read_document_texts,
    make_dirty_documents,
    words,
)


def fingerprint(text):
    tokens = words(ascii_lower(text))
    shingles = [
        " ".join(tokens[i : i + 3]) for i in range(max(len(tokens) - 2, bool(tokens)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_pairs_within_distance(fingerprints, distance):
    pairs = combinations(sorted(fingerprints), 2)
    return [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= distance
    ]


def label_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    for left, right in edges:
        low, high = sorted((labels[left], labels[right]))
        labels = {
            node: low if label == high else label for node, label in labels.items()
        }
    return labels


def test_report_matches_brute_force(spark, small_data):
    fingerprints = {
        n: fingerprint(text) for n, text in read_document_texts(small_data).items()
    }
    components = label_connected_components(
        fingerprints, find_pairs_within_distance(fingerprints, 2)
    )
    expected = {n: (n, f"{fingerprints[n]:016x}", components[n]) for n in fingerprints}
    assert index_by_id(simhash_groups(spark, small_data)) == expected


def test_grouping_matches_brute_force_on_near_duplicates_and_edge_cases(spark):
    original = generate_prose(1, 1500)
    texts = (
        EDGE_CASE_TEXTS
        + ["ONE", "a b c d"]
        + [original + f" {generate_prose(n, 4)}" for n in range(12)]
    )
    fingerprints = dict(enumerate(map(fingerprint, texts)))
    components = label_connected_components(
        fingerprints, find_pairs_within_distance(fingerprints, 2)
    )
    assert len(set(components.values())) < len(set(fingerprints.values()))
    actual = index_by_id(find_near_duplicates(make_documents(spark, texts)))
    assert {n: row.fingerprint % 2**64 for n, row in actual.items()} == fingerprints
    assert {n: row.component_id for n, row in actual.items()} == components


@pytest.mark.parametrize("distance, crowded", [(2, 1000), (2, 4), (3, 20), (1, 4)])
def test_finds_all_similar_pairs_in_sparse_and_skewed_shards(
    spark, as_if_large, distance, crowded
):
    rng, values = random.Random(3), set()
    for centre in (0, 2**64 - 1, rng.getrandbits(64)):
        for _ in range(80):
            values.add(
                centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 3)))
            )
    fingerprints = dict(enumerate(values))
    rows = (
        {"node": n, "fingerprint": v - (v >> 63 << 64)} for n, v in fingerprints.items()
    )
    pairs_df = find_similar_pairs(
        create_dataframe(spark, rows, "node long, fingerprint long"), distance, crowded
    )
    assert sorted(pairs_df.collect()) == find_pairs_within_distance(
        fingerprints, distance
    )


def test_large_shard_with_short_posting_lists_does_not_need_bit_flip_search(
    spark, monkeypatch
):
    rng = random.Random(5)
    values = [rng.getrandbits(64) & 0x7FFF0000FFFF0000 for _ in range(300)]
    fingerprints = dict(
        enumerate(values + [value ^ (1 << 16 | 1 << 56) for value in values[:40]])
    )
    empty_df = empty_dataframe(spark, "left long, right long")
    monkeypatch.setattr("gearhum.llm.simhash._by_flipped_bits", lambda *_: empty_df)
    rows = ({"node": n, "fingerprint": value} for n, value in fingerprints.items())
    pairs_df = find_similar_pairs(
        create_dataframe(spark, rows, "node long, fingerprint long")
    )
    assert (
        sorted(pairs_df.collect()) == find_pairs_within_distance(fingerprints, 2) != []
    )


def test_finds_connected_components_with_edges_split_across_tasks(spark):
    edges = (
        [(n, n + 1) for n in range(100)]
        + [(500, n) for n in range(200, 300)]
        + [(-7, 900)]
    )
    random.Random(1).shuffle(edges)
    edges_df = create_dataframe(
        spark, ({"left": a, "right": b} for a, b in edges), "left long, right long"
    )
    expected = label_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert dict(connected_components(edges_df, links_at_once=25).collect()) == expected


def test_deduplication_preserves_dirty_row_columns_and_handles_empty_input(spark):
    docs = make_dirty_documents(spark, "Some Words", "some\nwords")
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert {n: row.fingerprint for n, row in index_by_id(deduplicated_df).items()} == {
        1: "own",
        3: "own",
    }
    assert find_near_duplicates(make_documents(spark, [])).isEmpty()
