import zlib
from collections import defaultdict
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from gearhum.llm.queries import hilbert_shards
from gearhum.llm.sharding import assign_shards, hilbert_index, write_shards
from tests.llm.corpora import (
    index_by_id,
    make_documents,
    read_document_texts,
    make_dirty_documents,
)


@pytest.mark.parametrize("axes, bits", [(1, 4), (2, 1), (2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_each_cell_once_in_adjacent_steps(axes, bits):
    cells = np.array(list(product(range(1 << bits), repeat=axes)))
    index = hilbert_index(cells.T, bits)
    assert sorted(index) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def test_shards_are_contiguous_hilbert_ranges_balanced_by_bytes(spark, small_data):
    encoded = {
        n: (text or "").encode() for n, text in read_document_texts(small_data).items()
    }
    actual = index_by_id(hilbert_shards(spark, small_data))
    assert {n: row[1:4] for n, row in actual.items()} == {
        n: (len(text) + 1, zlib.crc32(text), "bytes") for n, text in encoded.items()
    }
    rows = sorted(actual.values(), key=lambda row: (row.shard, row.slot))
    shards = defaultdict(list)
    assert [row.curve_index for row in rows] == sorted(row.curve_index for row in rows)
    for row in rows:
        assert row.slot == len(shards[row.shard])
        shards[row.shard].append(row.size)
    sizes = [row.size for row in rows]
    assert list(shards) == list(range(8))
    assert all(
        abs(sum(shard) - sum(sizes) / 8) <= max(sizes) for shard in shards.values()
    )


def test_output_files_are_clustered_on_both_dimensions(spark, tmp_path, as_if_large):
    docs = spark.range(1024).selectExpr(
        "id doc_id", "'t' text", "id % 32 x", "id DIV 32 y"
    )
    assignment_df = assign_shards(docs, ["x", F.exp("y")], 4)
    write_shards(docs, assignment_df, str(tmp_path / "out"), file_rows=64)
    grouped_by_file = spark.read.parquet(str(tmp_path / "out")).groupBy(
        "_metadata.file_path"
    )
    file_stats = grouped_by_file.agg(
        F.expr("max(x) - min(x)"), F.expr("max(y) - min(y)"), F.count("*")
    ).collect()
    assert [row[1:] for row in file_stats] == [(7, 7, 64)] * 16


def test_skewed_cell_is_split_evenly_by_row_count(spark, as_if_large):
    assignment_df = assign_shards(
        make_documents(spark, ["same"] * 101), ["lang", "source"], 8, "rows"
    )
    sizes = [size for _, size in assignment_df.groupBy("shard").count().collect()]
    assert sorted(sizes) == [12] * 3 + [13] * 5


def test_sharding_deduplicates_dirty_rows_by_id_and_handles_empty_input(spark):
    actual = index_by_id(
        assign_shards(
            make_dirty_documents(spark, "é" * 99_999, "b"), ["lang", "size"], 8
        )
    )
    assert {n: row.size for n, row in actual.items()} == {1: 199_999, 2: 2, 3: 1}
    assert assign_shards(make_documents(spark, []), ["lang", "n_chars"], 8).isEmpty()
