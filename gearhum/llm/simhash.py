"""Near-duplicate detection by SimHash, with a byte-position index and a count filter.

Fingerprints within Hamming distance ``d`` agree in at least ``8 - d`` of their eight bytes. An
inverted index from (position, byte) to fingerprints counts the bytes each pair shares. Pairs that
reach this minimum become candidates, and their Hamming distance is then verified.

A single index would have only 2,048 posting lists, each growing with the corpus, so it is sharded.
The bytes form ``d + 2`` groups, of which a similar pair shares at least two, and each fingerprint
is indexed in one shard per pair of groups. This keeps posting lists short without losing matches.
If many near-duplicates still produce a long list, that shard is searched by bit-flip probing.
"""

from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gearhum.llm.components import connected_components
from gearhum.llm.documents import WORD_PATTERN, select_document_texts, exclude_documents
from gearhum.storage.scratch import materialized

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
# Above this length, self-joining a posting list produces more rows than bit-flip probing.
LONG_POSTING_LIST_THRESHOLD = 32

_FINGERPRINT_BYTES = 8
_SHARD_KEY = ["mask", "shard"]


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each document's ``fingerprint`` and ``component_id``, the smallest id in its component.

    Documents are connected, directly or transitively, by fingerprints that differ in at most
    ``max_distance`` bits. Fingerprints are deduplicated first, so each is searched only once.

    Null, empty or blank text has fingerprint zero and is matched like any other. Long text is not
    truncated. Null and duplicate ids are handled by
    :func:`~gearhum.llm.documents.deduplicate_by_id`. Other columns are ignored, and empty input
    returns no rows.
    """
    fingerprints = materialized(compute_fingerprints(docs, shingle_words))
    nodes = materialized(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    components = connected_components(find_similar_pairs(nodes, max_distance))
    component_lookup = nodes.join(components, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")
    )
    clustered = fingerprints.join(materialized(component_lookup), "fingerprint")
    return clustered.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the lowest-id document per :func:`find_near_duplicates` component, with all columns."""
    components = find_near_duplicates(docs, shingle_words, max_distance)
    return exclude_documents(docs, components.filter("doc_id != component_id"))


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Compute each document's SimHash: the bits set in more than half of its XXH64 shingle hashes.

    Only ASCII letters are lower-cased, and repeated shingles count every time. Text with fewer than
    ``shingle_words`` words forms a single shingle.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")
    words = F.regexp_extract_all(_ascii_lower(F.col("text")), F.lit(WORD_PATTERN), 0)
    tokenized = select_document_texts(docs).select("doc_id", words.alias("words"))
    last_start = F.greatest(F.size("words") - shingle_words, F.lit(0))
    exploded = tokenized.withColumn(
        "at", F.explode_outer(F.sequence(F.lit(0), last_start))
    )
    shingle = F.concat_ws(
        " ", *(F.get("words", F.col("at") + i) for i in range(shingle_words))
    )
    # Spark's xxhash64 is XXH64 with seed 42.
    shingle_hash = F.when(F.size("words") > 0, F.xxhash64(shingle)).otherwise(0)
    # Each sum packs the counters for two bit positions, one in each 32-bit half.
    sums = [
        F.expr(f"sum(bits >>> {bit} & {1 << 32 | 1}) AS sum{bit}") for bit in range(32)
    ]
    hashed = exploded.select("doc_id", shingle_hash.alias("bits"))
    bit_counts = hashed.groupBy("doc_id").agg(F.count("*").alias("shingles"), *sums)
    majority_expr = " | ".join(
        f"if(2 * (sum{bit % 32} >>> {bit & 32} & {(1 << 32) - 1}) > shingles, 1L << {bit}, 0)"
        for bit in range(64)
    )
    return bit_counts.select("doc_id", F.expr(majority_expr).alias("fingerprint"))


def find_similar_pairs(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_postings: int = LONG_POSTING_LIST_THRESHOLD,
) -> DataFrame:
    """Return all ``node`` pairs (``left`` < ``right``) within Hamming distance ``max_distance``.

    The ``fingerprint`` values must be distinct, which bounds the number of matches per node.
    """
    if not 0 <= max_distance <= 4:
        raise ValueError("max_distance must be from 0 to 4")
    entries = fingerprints.withColumn(
        "mask", F.explode(_long_array_literal(_shard_masks(max_distance)))
    )
    entries = entries.withColumn("shard", F.expr("fingerprint & mask"))
    shard_sizes = materialized(entries.groupBy(_SHARD_KEY).count().filter("count > 1"))
    entries = materialized(entries.join(shard_sizes, _SHARD_KEY))
    posting_lists = _build_postings(
        entries.filter(F.col("count") > max_postings)
    ).groupBy(*_SHARD_KEY, "position", "byte")
    skewed_shards = materialized(
        posting_lists.count()
        .filter(F.col("count") > max_postings)
        .select(_SHARD_KEY)
        .distinct()
    )
    shared_byte_pairs = _find_pairs_by_shared_bytes(
        entries.join(skewed_shards, _SHARD_KEY, "left_anti"), max_distance
    )
    probed_pairs = _by_flipped_bits(
        entries.join(skewed_shards, _SHARD_KEY, "left_semi"), max_distance
    )
    return shared_byte_pairs.unionByName(probed_pairs).distinct()


def _build_postings(entries: DataFrame) -> DataFrame:
    """Index the bytes outside the shard's mask; those inside are shared by all its members."""
    return (
        entries.withColumn(
            "position", F.explode(F.sequence(F.lit(0), F.lit(_FINGERPRINT_BYTES - 1)))
        )
        .filter("(mask >>> 8 * position & 255) = 0")
        .withColumn("byte", F.expr("fingerprint >>> 8 * position & 255"))
    )


def _find_pairs_by_shared_bytes(entries: DataFrame, max_distance: int) -> DataFrame:
    """Find candidate pairs that share enough bytes, then verify their Hamming distance."""
    postings = _build_postings(entries)
    byte_matches = _join_candidate_pairs(postings, postings, ["position", "byte"])
    match_counts = byte_matches.groupBy("mask", "left", "right", "difference").count()
    candidates = match_counts.filter(
        F.col("count") + F.bit_count("mask") / 8 >= _FINGERPRINT_BYTES - max_distance
    )
    return candidates.filter(F.bit_count("difference") <= max_distance).select(
        "left", "right"
    )


def _by_flipped_bits(entries: DataFrame, max_distance: int) -> DataFrame:
    """Find similar pairs with a meet-in-the-middle join on bit-flipped fingerprints.

    The two sides split ``max_distance`` flips between them, so matches need no verification.
    """

    def generate_probes(radius: int) -> DataFrame:
        bit_combinations = (
            bits for size in range(radius + 1) for bits in combinations(range(64), size)
        )
        flips = _long_array_literal(
            [sum(1 << bit for bit in bits) for bits in bit_combinations]
        )
        unmasked_flips = F.filter(
            flips, lambda flip: flip.bitwiseAND(F.col("mask")) == 0
        )
        exploded = entries.withColumn("flip", F.explode(unmasked_flips))
        return exploded.withColumn("probe", F.expr("fingerprint ^ flip"))

    half = max_distance // 2
    return _join_candidate_pairs(
        generate_probes(half), generate_probes(max_distance - half), ["probe"]
    ).select("left", "right")


def _join_candidate_pairs(
    left: DataFrame, right: DataFrame, join_keys: list[str]
) -> DataFrame:
    join_keys = [*_SHARD_KEY, *join_keys]
    left = left.select(*join_keys, F.col("node").alias("left"), "fingerprint")
    right = right.select(
        *join_keys, F.col("node").alias("right"), F.col("fingerprint").alias("other")
    )
    pairs = left.join(right, join_keys).filter("left < right")
    return pairs.select(
        "mask", "left", "right", F.expr("fingerprint ^ other AS difference")
    )


def _shard_masks(max_distance: int) -> list[int]:
    num_groups = max_distance + 2
    group_masks = [
        sum(0xFF << 8 * byte for byte in range(i, _FINGERPRINT_BYTES, num_groups))
        for i in range(num_groups)
    ]
    return [first | second for first, second in combinations(group_masks, 2)]


def _long_array_literal(unsigned: list[int]) -> Column:
    signed = (value - (value >> 63 << 64) for value in unsigned)
    return F.expr(f"array({', '.join(f'{value}L' for value in signed)})")


def _ascii_lower(text: Column) -> Column:
    """Lower-case ASCII letters only, using ``lower`` as a fast path for pure ASCII text."""
    is_ascii = F.octet_length(text) == F.length(text)
    translated = F.translate(text, ascii_uppercase, ascii_lowercase)
    return F.when(is_ascii, F.lower(text)).otherwise(translated)
