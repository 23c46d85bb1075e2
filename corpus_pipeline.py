"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. Outputs are written to shared storage as
Parquet and read back, so losing an executor never recomputes an earlier stage. Each intermediate
output is deleted once the next one is written, so at most two are stored at a time.

The first stage drops null, empty and very short texts. The second drops rows with a null
``doc_id`` and deduplicates on it. Ties are broken by the smallest id. All other columns, regardless
of name or nulls, pass through until packing. Empty input produces empty output.
"""

from argparse import ArgumentParser
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from gearhum.llm.documents import read_documents
from gearhum.llm.exact_dedup import drop_exact_duplicates
from gearhum.llm.packing import assemble_sequences
from gearhum.llm.pii import redact_personal_data
from gearhum.llm.quality import drop_low_quality
from gearhum.llm.queries import build_packed_pieces
from gearhum.llm.simhash import drop_near_duplicates
from gearhum.session import build_session
from gearhum.storage.scratch import materialized, staged


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive or match none of the corpus languages."""
    return drop_low_quality(docs)


def deduplicate_exactly(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that differ only in whitespace type, keeping the first."""
    return drop_exact_duplicates(docs)


def deduplicate_nearly(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per SimHash cluster (3-word shingles, Hamming distance <= 2)."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders such as ``[EMAIL]``."""
    return redact_personal_data(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack related documents into 2,048-token sequences, one row per piece with its ids."""
    return build_packed_pieces(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", deduplicate_exactly),
    ("simhash_near_dedup", deduplicate_nearly),
    ("pii", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_documents(spark, sf_dir)
    *upstream_stages, final_stage = (stage for _, stage in STAGES)
    with ExitStack() as stack:
        for stage in upstream_stages:
            with stack.pop_all():
                docs = stack.enter_context(staged(stage(spark, docs, sf_dir)))
        return materialized(final_stage(spark, docs, sf_dir))


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the sequences, as Parquet")
    options = parser.parse_args()
    assemble_sequences(run(build_session(), options.data_dir)).write.parquet(
        options.output
    )
