"""Field-level audits of raw payloads against the declared schema."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gearhum.functions import tokens
from gearhum.functions.clock import utc_date
from gearhum.functions.payload import DECLARED_KEYS, TIME_KEY, is_canonical_payload

QUALITY_KEY = ("arrival_date", "field_name")
_QUALITY_CATEGORIES = ("null", "nan", "bad", "ok")
QUALITY_COUNTS = (
    "absent_count",
    *(f"{category}_count" for category in _QUALITY_CATEGORIES),
)


def profile_payload_fields(records: DataFrame) -> DataFrame:
    """Return the record count and first and last arrival time per top-level key and JSON type."""
    fields = _fields(records, ["arrived_at"]).withColumn(
        "json_type", tokens.get_json_type("token")
    )
    field_counts = fields.groupBy("is_regular", "field_name", "json_type").agg(
        F.count("*").alias("record_count"),
        F.min("arrived_at").alias("first_seen"),
        F.max("arrived_at").alias("last_seen"),
    )
    declared_sql = ", ".join(
        f"struct('{key}' AS field_name, '{'string' if key == TIME_KEY else 'number'}' AS json_type)"
        for key in DECLARED_KEYS
    )
    per_field = field_counts.selectExpr(
        f"inline(IF(is_regular, array({declared_sql}), array(struct(field_name, json_type))))",
        *("record_count", "first_seen", "last_seen"),
    ).filter("field_name IS NOT NULL")
    profile = per_field.groupBy("field_name", "json_type").agg(
        F.sum("record_count").alias("record_count"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
    return profile.withColumn("is_declared", _is_declared())


def rescue_fields(records: DataFrame) -> DataFrame:
    """Return the undeclared fields and unparseable values that cleansing would drop."""
    rescued = _fields(records, ["sequence_no"]).filter(
        ~_is_declared() | (_quality_category() == "bad")
    )
    return rescued.select(
        "sequence_no",
        "field_name",
        F.when(_is_declared(), "bad_value").otherwise("unknown_field").alias("reason"),
        tokens.extract_string("token").alias("text_value"),
        tokens.to_json_text("token").alias("json_value"),
    )


def count_field_quality(records: DataFrame) -> DataFrame:
    """Count absent, null, NaN, bad and ok values per arrival date and declared key.

    The counts are additive across batches.
    """
    classified = _fields(records, ["arrived_at"]).select(
        utc_date("arrived_at").alias("arrival_date"),
        F.when(_is_declared(), F.col("field_name")).alias("declared_name"),
        F.when(F.col("is_regular"), "ok")
        .otherwise(_quality_category())
        .alias("verdict"),
        "is_regular",
        "is_first",
    )
    # Aggregate to a few dozen rows per day, then explode so every key gets the payload counts.
    counts = classified.groupBy(
        "arrival_date", "declared_name", "verdict", "is_regular"
    ).agg(F.count("*").alias("fields"), F.count_if("is_first").alias("payloads"))
    per_key = counts.withColumn(
        "field_name", F.explode(F.lit(list(DECLARED_KEYS)))
    ).withColumn(
        "present", F.expr("IF(is_regular OR declared_name = field_name, fields, 0)")
    )
    return per_key.groupBy(*QUALITY_KEY).agg(
        F.expr("sum(payloads - present) AS absent_count"),
        *(
            F.expr(f"sum(IF(verdict = '{name}', present, 0)) AS {name}_count")
            for name in _QUALITY_CATEGORIES
        ),
    )


def _fields(records: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
    """Explode each JSON object payload into one row per top-level field.

    An empty object yields one row with a null field name, so every object has one ``is_first`` row.
    So does a canonical payload (``is_regular``), which is not parsed because its fields are known.
    """
    payload_text = F.col("payload").cast("string")
    parsed = records.withColumn(
        "is_regular", is_canonical_payload(payload_text)
    ).withColumn(
        "parsed", F.when(~F.col("is_regular"), tokens.parse_tokens(payload_text))
    )
    keep_columns = (*keep_columns, "is_regular")
    # The explode blocks predicate pushdown, which would duplicate the parse expression.
    objects = parsed.select(
        *keep_columns,
        F.explode(F.array(tokens.extract_payload("parsed"))).alias("body"),
    )
    entries = objects.filter("is_regular OR body IS NOT NULL").select(
        *keep_columns,
        F.posexplode_outer(tokens.deduplicate_entries("body")).alias(
            "position", "entry"
        ),
    )
    return entries.select(
        *keep_columns,
        tokens.extract_string("entry.key").alias("field_name"),
        F.expr("entry.value AS token"),
        F.expr("coalesce(position, 0) = 0 AS is_first"),
    )


def _is_declared() -> Column:
    return F.col("field_name").isin(*DECLARED_KEYS)


def _quality_category() -> Column:
    """Classify a declared field's value as null, nan, bad or ok under the cleansing rules."""
    return (
        F.when(F.isnull("token"), "null")
        .when(
            F.col("field_name") == TIME_KEY,
            F.when(F.isnull(tokens.extract_timestamp("token")), "bad").otherwise("ok"),
        )
        .when(tokens.is_nan("token"), "nan")
        .when(tokens.get_json_type("token") == "number", "ok")
        .otherwise("bad")
    )
