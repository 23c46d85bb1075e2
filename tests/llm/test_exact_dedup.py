import re
from itertools import product

import duckdb

from gearhum.llm.exact_dedup import (
    MIN_HOT_KEY_ROWS,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from gearhum.llm.queries import EXACT_DUPLICATES_SQL, exact_duplicates
from tests.comparing import assert_same_table
from tests.llm.corpora import index_by_id, make_documents, make_dirty_documents


def test_groups_documents_by_exact_normalized_text(spark, as_if_large):
    block_texts = [
        "".join(parts)
        for n in range(5)
        for parts in product(["abcd", "abce"], repeat=n)
    ]
    normalization_cases = [
        None,
        " ",
        "\n\n",
        "a b",
        "a\t\r\n b",
        "a  b",
        " a b",
        "a b",
        "A b",
        "abcé",
        "abcè",
    ]
    texts = (
        block_texts
        + normalization_cases
        + ["abcdabc", "abcd\x00"]
        + ["abcdabce"] * (MIN_HOT_KEY_ROWS + 10)
    )
    normalized = [re.sub(r"[\x20\x09-\x0D]+", " ", text or "") for text in texts]
    assert index_by_id(
        find_exact_duplicates(make_documents(spark, texts), block_bytes=4)
    ) == {
        doc_id: (
            doc_id,
            normalized.index(text),
            normalized.count(text),
            normalized.index(text) == doc_id,
        )
        for doc_id, text in enumerate(normalized)
    }


def test_distinguishes_long_texts_differing_only_in_last_byte(spark):
    texts = ["word " * 100_000 + suffix for suffix in ("x", "y", "x")]
    actual = index_by_id(
        find_exact_duplicates(make_documents(spark, texts), block_bytes=1 << 17)
    )
    assert [actual[doc_id].keep_id for doc_id in range(3)] == [0, 1, 0]


def test_preserves_columns_of_dirty_rows_and_handles_empty_input(spark):
    docs_df = make_dirty_documents(spark, "a\nb", "a b")
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert {
        doc_id: (row.text, row.kept)
        for doc_id, row in index_by_id(deduplicated_df).items()
    } == {
        1: ("a\nb", "own"),
        3: (None, "own"),
    }
    assert find_exact_duplicates(make_documents(spark, [])).isEmpty()


def test_report_matches_reference_sql(spark, small_data):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{small_data}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(EXACT_DUPLICATES_SQL).to_arrow_table()
    assert_same_table(exact_duplicates(spark, small_data), expected)
