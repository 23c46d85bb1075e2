import pytest
from pyspark.sql import functions as F

from gearhum.llm import queries
from gearhum.llm.pii import redact_personal_data
from tests.llm.corpora import make_documents, generate_prose

# Synthetic text with a truncated sequence, an invalid byte and a surrogate before an email address.
INVALID_UTF8 = (
    generate_prose(1).encode() + b" caf\xc3 \xff \xed\xa0\x80 me@example.org \xf0\x9f"
)


def make_invalid_utf8_documents(spark):
    docs_df = make_documents(spark, [generate_prose(n) for n in range(12)])
    text_col = F.when(
        F.col("doc_id") == 0, F.lit(INVALID_UTF8).cast("string")
    ).otherwise(F.col("text"))
    return docs_df.withColumn("text", text_col)


@pytest.mark.parametrize(
    "report",
    [queries.bpe_round_trip, queries.quality_verdicts, queries.pack_by_retrieval],
)
def test_invalid_utf8_is_treated_as_replacement_characters(spark, tmp_path, report):
    sanitized_texts = [
        INVALID_UTF8.decode(errors="replace"),
        *(generate_prose(n) for n in range(1, 12)),
    ]
    make_invalid_utf8_documents(spark).write.parquet(
        str(tmp_path / "broken" / "documents.parquet")
    )
    make_documents(spark, sanitized_texts).write.parquet(
        str(tmp_path / "mended" / "documents.parquet")
    )
    actual_df, expected_df = (
        report(spark, str(tmp_path / name)) for name in ("broken", "mended")
    )
    assert sorted(actual_df.collect()) == sorted(expected_df.collect())


def test_redaction_offsets_are_correct_after_invalid_utf8(spark):
    redacted = (
        redact_personal_data(make_invalid_utf8_documents(spark))
        .filter("doc_id = 0")
        .first()
    )
    assert redacted.text == INVALID_UTF8.decode(errors="replace").replace(
        "me@example.org", "[EMAIL]"
    )
