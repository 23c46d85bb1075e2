"""Small test corpora. All texts, names and numbers are synthetic."""

import random
import re
from pathlib import Path

import pyarrow.parquet as pq

from gearhum.sources.literals import create_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that collide with the operators' own columns.
CONFLICTING_COLUMNS = (
    "count row rank kept key name level start end spans shard slot size ids length token score "
    "family words data verdict redacted fingerprint component_id"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "  Two\twords\n",
    "İstanbul ΣΑΣ é 漢字 😀 joined too \x00\x1c\x85",
    "a" * 3000,
    "it's <|endoftext|>x<|startoftext|> 12,345.6",
]


def make_documents(spark, texts, lang="en"):
    """Build a documents DataFrame from a list of texts (IDs start at 0) or a dict keyed by ID."""
    id_text_pairs = texts.items() if isinstance(texts, dict) else enumerate(texts)
    rows = (
        {
            "doc_id": doc_id,
            "text": text,
            "lang": lang,
            "source": "web",
            "n_chars": len(text or ""),
        }
        for doc_id, text in id_text_pairs
    )
    return create_dataframe(spark, rows, DOCUMENT_SCHEMA)


def make_dirty_documents(spark, text, other_text):
    """Build documents with duplicate rows (ID 1), conflicting texts (ID 2), nulls and extra columns."""
    id_text_pairs = [
        (1, text),
        (1, text),
        (2, other_text),
        (2, ""),
        (None, text),
        (3, None),
    ]
    rows = (
        {"doc_id": doc_id, "text": t, **dict.fromkeys(CONFLICTING_COLUMNS, "own")}
        for doc_id, t in id_text_pairs
    )
    extra_columns_ddl = "".join(f", `{name}` string" for name in CONFLICTING_COLUMNS)
    return create_dataframe(spark, rows, DOCUMENT_SCHEMA + extra_columns_ddl)


def generate_prose(seed, num_words=120, alphabet="abcdefghilmnoprstu"):
    """Generate sentences of random words mixed with common stop words."""
    rng = random.Random(seed)

    def generate_word():
        if rng.random() < 0.3:
            return rng.choice(["the", "the", "of", "and", "to", "in"])
        return "".join(rng.choices(alphabet, k=rng.randint(3, 8)))

    words = [generate_word() for _ in range(num_words)]
    return " ".join(
        " ".join(words[start : start + 12]).capitalize() + "."
        for start in range(0, num_words, 12)
    )


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def read_document_texts(data_dir):
    table = pq.read_table(Path(data_dir, "documents.parquet"))
    return dict(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    )


def index_by_id(df):
    rows = df.collect()
    rows_by_id = {row.doc_id: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id
