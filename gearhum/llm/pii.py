"""Detect PII by bootstrapped contextual extraction, using only built-in DataFrame functions.

Emails, IP addresses, card and phone numbers are matched by regex and serve as seeds. The words
around each mention of a seed or candidate identifier form its context patterns. Confidence is then
propagated through the bipartite pattern-instance graph: a pattern's confidence reflects the
fraction of its instances that are trusted, and a reliable pattern promotes its other instances to
trusted, which in turn support further patterns.

Texts are scanned once. Only mentions are shuffled, and instances are stored as hashes.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gearhum.llm.documents import (
    deduplicate_by_id,
    select_document_texts,
    sanitize_text,
)
from gearhum.storage.scratch import materialized

# Seed regexes. Lookbehinds and possessive quantifiers don't change what matches; they keep matching
# linear and prevent stack overflows on very long runs of letters or digits.
SEED_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
DISCOVERED_KIND = "identifier"
PII_KINDS = (*SEED_PATTERNS, DISCOVERED_KIND)

# Matches seven or more grouped digits, or six or more characters including a digit or an at sign.
# A digit match also consumes any attached suffix, such as an extension. Rejecting it instead would
# make the regex rescan a long run from each of its groups.
_CANDIDATE_PATTERN = (
    r"(?<![\w@./+-])(?:\(?[0-9](?:[\x20().-]{0,2}[0-9]){6,}+(?:(?=[\w@])[\w@./+-]*\w)?"
    r"|(?=[A-Za-z_./+-]*+[0-9@])[\w@][\w@./+-]{4,}\w)"
)
_OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_CONTEXT_CHARS = 48
_BLOCK_CHARS = 1024


@dataclass(frozen=True)
class BootstrapConfig:
    """A reliable pattern needs at least ``min_support`` trusted instances and ``min_confidence``."""

    iterations: int = 3
    min_support: int = 3
    min_confidence: float = 0.6


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    bootstrapping: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Return each document's PII ``spans``: ``kind``, ``start``, ``end`` and ``confidence``.

    Offsets are in code points, and the end is exclusive. Spans are sorted by start, then in
    ``PII_KINDS`` order. Spans of the same seed kind never overlap, and a discovered span never
    overlaps any other. The ``value`` column of ``seeds`` can supply additional known identifiers,
    such as customer numbers. A number that fails card or IP address validation counts as negative
    evidence for its patterns.

    Null or empty texts have no spans, and long texts are not truncated. Null and duplicate ids are
    handled as in :func:`~gearhum.llm.documents.deduplicate_by_id`, other columns are ignored, and
    empty input returns no rows.
    """
    texts = select_document_texts(docs)
    spans = _collect_spans_by_document(
        _detect_spans(texts, seeds, bootstrapping), "confidence"
    )
    doc_spans = texts.select("doc_id").join(spans, "doc_id", "left")
    return doc_spans.withColumn("spans", F.coalesce("spans", F.array()))


def redact_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    bootstrapping: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Replace each span from :func:`find_personal_data` with a placeholder such as ``[EMAIL]``.

    Overlapping spans collapse into the first span's placeholder. If an ``n_chars`` column exists,
    it is recomputed for redacted rows. All other values, including null texts, are unchanged.
    """
    span_window = Window.partitionBy("doc_id").orderBy(*_span_order())
    prev_max_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = _detect_spans(select_document_texts(docs), seeds, bootstrapping).withColumn(
        "reach", prev_max_end
    )
    spans = materialized(
        _collect_spans_by_document(spans.fillna(0, ["reach"]), "reach")
    )

    df = deduplicate_by_id(docs).select("doc_id", F.struct("*").alias("row"))
    blocks = F.regexp_extract_all(
        sanitize_text("row.text"), F.lit(f"(?s).{{1,{_BLOCK_CHARS}}}+"), 0
    )
    df = df.join(spans, "doc_id", "left")
    df = df.withColumn("blocks", F.when(F.isnotnull("spans"), blocks))
    df = df.select(
        "row", _redact_spans(F.col("blocks"), F.col("spans")).alias("redacted")
    )
    columns = {name: F.col("row")[name] for name in docs.columns}
    columns["text"] = F.coalesce("redacted", columns["text"])
    if "n_chars" in columns:
        redacted_length = F.length("redacted").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = F.coalesce(redacted_length, columns["n_chars"])
    return df.select(*(value.alias(name) for name, value in columns.items()))


def _detect_spans(
    texts: DataFrame, seeds: DataFrame | None, bootstrapping: BootstrapConfig
) -> DataFrame:
    """Return the mentions of seeds and trusted instances, each with its ``confidence``."""
    mentions = materialized(_extract_mentions(texts))
    is_seed = F.col("kind") != DISCOVERED_KIND
    seed_confidence = F.lit(1.0)
    seed_instances = mentions.filter(is_seed).select("instance")
    if seeds is not None:
        seed_instances = seed_instances.union(
            seeds.select(F.xxhash64(F.col("value").cast("string")))
        )
    seed_instances = seed_instances.distinct().withColumn("confidence", seed_confidence)
    trusted = _bootstrap(mentions, seed_instances, bootstrapping)
    discovered = mentions.filter(~is_seed).join(trusted, "instance")
    return (
        mentions.filter(is_seed)
        .withColumn("confidence", seed_confidence)
        .unionByName(discovered)
    )


def _span_order() -> list[Column]:
    return [F.col("start"), F.array_position(F.lit(list(PII_KINDS)), F.col("kind"))]


def _collect_spans_by_document(spans: DataFrame, extra_col: str) -> DataFrame:
    sortable_span = F.struct(
        *_span_order(), F.struct("kind", "start", "end", extra_col).alias("span")
    )
    return spans.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(sortable_span))["span"].alias("spans")
    )


def _bootstrap(
    mentions: DataFrame, seeds: DataFrame, config: BootstrapConfig
) -> DataFrame:
    """Return each trusted ``instance`` with its ``confidence``. Duplicate mentions count once."""
    edges = mentions.select(
        "instance", "refuted", F.explode("patterns").alias("pattern")
    )
    edges = materialized(edges.distinct())
    trusted = seeds = materialized(seeds)
    trusted_count = trusted.count()
    for _ in range(config.iterations):
        patterns = edges.join(trusted, "instance", "left").groupBy("pattern")
        patterns = patterns.agg(
            F.count("confidence").alias("support"),
            (F.sum("confidence") / (F.count("*") + 1)).alias("confidence"),
        )
        supported = patterns.filter(F.col("support") >= config.min_support)
        reliable = materialized(
            supported.filter(F.col("confidence") >= config.min_confidence)
        )
        promoted = (
            edges.filter("NOT refuted").join(reliable, "pattern").select(*seeds.columns)
        )
        updated = (
            seeds.union(promoted)
            .groupBy("instance")
            .agg(F.max("confidence").alias("confidence"))
        )
        trusted = materialized(updated)
        prev_count = trusted_count
        if (trusted_count := trusted.count()) == prev_count:
            break
    return trusted


def _extract_mentions(texts: DataFrame) -> DataFrame:
    """Extract valid seeds and candidates that overlap no seed, with their offsets and patterns."""
    kind, value = F.col("kind"), F.col("value")
    matches = _find_regex_matches(texts).select(
        "doc_id",
        "kind",
        "number",
        F.length(value).alias("length"),
        (F.length("before") + F.length(value)).alias("advance"),
        _is_valid(kind, value).alias("valid"),
        ((kind == DISCOVERED_KIND) & _fails_validation(value)).alias("refuted"),
        F.xxhash64(value).alias("instance"),
        _context_patterns(F.col("before"), F.col("after")).alias("patterns"),
    )
    match_window = Window.partitionBy("doc_id", "kind").orderBy("number")
    spans = matches.repartition("doc_id").withColumn(
        "end", F.sum("advance").over(match_window)
    )
    spans = spans.filter("valid").withColumn("start", F.col("end") - F.col("length"))

    doc_window = Window.partitionBy("doc_id")
    is_seed = kind != DISCOVERED_KIND
    last_end = F.max(F.when(is_seed, F.col("end"))).over(doc_window.orderBy("start"))
    next_start = F.min(F.when(is_seed, F.col("start"))).over(
        doc_window.orderBy(F.desc("start"))
    )
    overlaps_seed = F.coalesce(
        (last_end > F.col("start")) | (next_start < F.col("end")), F.lit(False)
    )
    mentions = spans.withColumn("covered", overlaps_seed).filter(
        is_seed | ~F.col("covered")
    )
    return mentions.select(
        "doc_id", "kind", "start", "end", "instance", "refuted", "patterns"
    )


def _find_regex_matches(texts: DataFrame) -> DataFrame:
    """Return each regex match with its index (``number``) and the text ``before`` and ``after``."""
    searches = [
        F.struct(
            F.lit(kind).alias("kind"),
            F.lit(regex).alias("form"),
            F.regexp_extract_all("text", F.lit(regex), 0).alias("values"),
        )
        for kind, regex in {
            **SEED_PATTERNS,
            DISCOVERED_KIND: _CANDIDATE_PATTERN,
        }.items()
    ]
    # Prefilter the texts, since every regex requires a digit or an at sign.
    extracted = texts.filter(F.col("text").rlike("[0-9@]")).select(
        "*", F.inline(F.array(*searches))
    )
    matched = extracted.filter(F.size("values") > 0).withColumn(
        "gaps", F.split("text", F.col("form"))
    )
    exploded = matched.select("*", F.posexplode("values").alias("number", "value"))
    before = F.expr("gaps[number] AS before")
    after = F.expr("gaps[number + 1] AS after")
    return exploded.select("doc_id", "kind", "number", "value", before, after)


def _context_patterns(before: Column, after: Column) -> Column:
    """Build a mention's context patterns: one or two words before, one on each side, two after."""

    def tokenize(context: Column) -> Column:
        normalized = F.regexp_replace(F.lower(context), "[0-9]+", "0")
        return F.regexp_extract_all(normalized, F.lit(r"\S+"), 0)

    left = F.reverse(tokenize(F.right(before, F.lit(_CONTEXT_CHARS))))
    right = tokenize(F.left(after, F.lit(_CONTEXT_CHARS)))
    space, slot = F.lit(" "), F.lit(" _ ")
    patterns = F.array(
        F.concat(F.get(left, 0), slot),
        F.concat(F.get(left, 1), space, F.get(left, 0), slot),
        F.concat(F.get(left, 0), slot, F.get(right, 0)),
        F.concat(slot, F.get(right, 0), space, F.get(right, 1)),
    )
    return F.filter(patterns, lambda pattern: pattern.rlike(r"\p{L}"))


def _is_valid(kind: Column, value: Column) -> Column:
    return (
        F.when(kind == "ip", _is_ipv4_address(value))
        .when(kind == "card", F.coalesce(_passes_luhn(value), F.lit(False)))
        .when(kind == "phone", F.length(_extract_digits(value)).between(10, 15))
        .otherwise(True)
    )


def _fails_validation(value: Column) -> Column:
    is_invalid_card = value.rlike(f"^{SEED_PATTERNS['card']}$") & ~_passes_luhn(value)
    is_invalid_ip = value.rlike(f"^{SEED_PATTERNS['ip']}$") & ~_is_ipv4_address(value)
    return F.coalesce(is_invalid_card | is_invalid_ip, F.lit(False))


def _is_ipv4_address(value: Column) -> Column:
    return value.rlike(rf"^(?:{_OCTET}\.){{3}}{_OCTET}$")


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(value: Column) -> Column:
    """Validate the Luhn checksum. Return null unless the value has 14 to 19 digits."""
    digits = F.split(F.reverse(_extract_digits(value)), "").cast("array<int>")
    doubled = F.transform(digits, lambda digit, i: digit * (1 + i % 2))
    checksum = F.aggregate(
        doubled, F.lit(0), lambda acc, n: acc + F.when(n > 9, n - 9).otherwise(n)
    )
    return F.when(F.length(_extract_digits(value)).between(14, 19), checksum % 10 == 0)


def _redact_spans(blocks: Column, spans: Column) -> Column:
    """Replace spans with placeholders. A span's ``reach`` is the maximum end of preceding spans.

    The text is passed in blocks because indexing by code point takes time linear in the offset.
    """

    def slice_text(start: Column, end: Column) -> Column:
        first, last = ((offset / _BLOCK_CHARS).cast("int") for offset in (start, end))
        block_text = F.array_join(F.slice(blocks, first + 1, last - first + 1), "")
        return F.substring(block_text, start % _BLOCK_CHARS + 1, end - start)

    def redact_segment(span: Column) -> Column:
        placeholder = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
        is_disjoint = span["start"] >= span["reach"]
        return F.when(
            is_disjoint, F.concat(slice_text(span["reach"], span["start"]), placeholder)
        )

    tail = slice_text(F.array_max(spans["end"]), F.size(blocks) * _BLOCK_CHARS)
    return F.concat(F.array_join(F.transform(spans, redact_segment), ""), tail)
