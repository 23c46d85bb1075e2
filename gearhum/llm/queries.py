"""Queries that run each operator on a directory's ``documents`` table and return a compact report.

Texts, ids and spans are reported as digests, so that two runs can be compared cheaply.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gearhum.llm.bpe import BpeCodec, encode_documents, get_tokenizer_path
from gearhum.llm.documents import select_document_texts, read_documents
from gearhum.llm.exact_dedup import find_exact_duplicates, normalize_whitespace
from gearhum.llm.licences import scan_licences, train_licence_model
from gearhum.llm.packing import pack_documents
from gearhum.llm.pii import DISCOVERED_KIND, SEED_PATTERNS, find_personal_data
from gearhum.llm.ppm import score_documents
from gearhum.llm.quality import evaluate_quality
from gearhum.llm.repeats import remove_repeats
from gearhum.llm.sharding import assign_shards, document_size
from gearhum.llm.simhash import find_near_duplicates

TOKENIZER = "word_bpe_49k.json"
END_ID = 1
FOLDS, HELD_OUT_FOLD = 7, 2
SHARDS = 8

# DuckDB equivalent of :func:`exact_duplicates`.
EXACT_DUPLICATES_SQL = r"""
    WITH normalized AS (
        SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text
        FROM documents
    )
    SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
           doc_id = min(doc_id) OVER copies AS kept, sha256(text) AS text_sha256
    FROM normalized
    WINDOW copies AS (PARTITION BY text)
"""


def pack_by_retrieval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack related documents into 2,048-token sequences, returning one row per piece."""
    return build_packed_pieces(read_documents(spark, data_dir)).drop("ids")


def build_packed_pieces(docs: DataFrame) -> DataFrame:
    """Pack documents and return each piece's position, its token ``ids`` and their CRC-32."""
    pieces = pack_documents(docs, BpeCodec(get_tokenizer_path(TOKENIZER)), END_ID)
    digest = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        digest,
        "doc_tokens",
        "sequence_id",
        "offset",
        "bm25",
        "ids",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's emails, IPs, card and phone numbers, and discovered identifiers."""

    def count_spans(kind: str) -> Column:
        return F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long")

    def format_spans(spans: Column | str) -> Column:
        parts = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(parts, ",")

    seed_spans = F.filter("spans", lambda span: span["kind"] != DISCOVERED_KIND)
    return find_personal_data(read_documents(spark, data_dir)).select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in SEED_PATTERNS),
        F.sha2(format_spans(seed_spans), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all occurrences of repeated 400-byte substrings and report per-document results."""
    return remove_repeats(read_documents(spark, data_dir), keep_first=False).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def ppm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with PPM and word unigram models, both trained on six of seven folds."""
    fold = F.crc32(F.col("doc_id").cast("string")) % FOLDS
    return score_documents(
        read_documents(spark, data_dir), training=fold != HELD_OUT_FOLD
    )


def hilbert_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign eight byte-balanced shards along a Hilbert curve over language, source and size."""
    dimensions = ["lang", "source", document_size()]
    balance_by = "bytes"
    return assign_shards(
        read_documents(spark, data_dir), dimensions, SHARDS, balance_by
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit(balance_by).alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of three-word shingles and group (Hamming distance <= 2)."""
    groups = find_near_duplicates(read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of ids and text."""
    codec = BpeCodec(get_tokenizer_path(TOKENIZER))
    return encode_documents(
        read_documents(spark, data_dir), codec, with_decoded=True
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def licence_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licence families detected and confirmed in each document's paragraphs."""
    licences = scan_licences(
        read_documents(spark, data_dir), train_licence_model(spark)
    )
    return licences.withColumn("families", F.array_join("families", ","))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the first one with the same text after whitespace normalization."""
    docs = read_documents(spark, data_dir)
    digest = F.sha2(normalize_whitespace("text"), 256).alias("text_sha256")
    digests = select_document_texts(docs).select("doc_id", digest)
    return find_exact_duplicates(docs).join(digests, "doc_id")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, language reference distances and ``kept`` flag."""
    return evaluate_quality(read_documents(spark, data_dir))
