"""Parse raw records into typed readings, for both batch and streaming DataFrames."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gearhum.functions import payload, tokens
from gearhum.functions.payload import ID_KEY, MEASURE_KEYS, TIME_KEY
from gearhum.schemas import RECORD_ORIGIN

# A plain cast would also accept "NaN", "1f" and "0x1p3" as numbers.
_DECIMAL_NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*\z"
_BLANK = r"^[ \t\r\n]*\z"


def decode_records(records: DataFrame) -> DataFrame:
    """Add the bronze columns: the key as a double (null if non-numeric) and the payload as text."""
    return records.withColumns(
        {
            "record_key": _try_cast_double(F.col("partition_key")),
            "record_value": F.col("payload").cast("string"),
        }
    )


def to_bronze(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return one bronze row per record, even if malformed, passing through the ``keep`` columns."""
    return decode_records(records).select("record_key", "record_value", *keep)


def to_silver(
    bronze: DataFrame, keep: Sequence[str] = (), keys: Sequence[str] = MEASURE_KEYS
) -> DataFrame:
    """Return one reading per ``record_value`` that is a JSON object with a numeric ID.

    The result has the ``keep`` columns, turbine_id, reading_ts and a column for each of the
    numeric payload ``keys``. An unparseable value becomes null without affecting the others.
    """
    parsed = _parse_payloads(bronze, keep, keys)
    return parsed.filter("turbine_id IS NOT NULL").drop("_is_object", "_other_id")


def parse_readings(
    records: DataFrame, keep: Sequence[str] = (), keys: Sequence[str] = MEASURE_KEYS
) -> DataFrame:
    """Parse raw records directly into readings, passing through the ``keep`` columns."""
    return to_silver(decode_records(records), keep, keys)


def extract_turbine_ids(records: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Return each record's ``keep`` columns and ``turbine_id`` (null for invalid records)."""
    return _parse_payloads(decode_records(records), keep, keys=()).select(
        *keep, "turbine_id"
    )


def validate_records(bronze: DataFrame) -> DataFrame:
    """Return every record with either its parsed reading or a rejection ``reason``.

    Only rejected records retain their ``record_value``, so the result is small enough to persist
    while it is written to two sinks.
    """
    keep = (*RECORD_ORIGIN, "record_value")
    record_value = F.col("record_value")
    reason = (
        F.when(F.col("turbine_id").isNotNull(), F.lit(None))
        .when(record_value.isNull() | record_value.rlike(_BLANK), "empty")
        .when(~F.col("_is_object"), "malformed")
        .when(F.col("_other_id").isNull(), "missing_id")
        .otherwise("bad_id")
    )
    parsed = _parse_payloads(bronze, keep, MEASURE_KEYS)
    return parsed.withColumns(
        {
            "reason": reason,
            "record_value": F.when(F.col("turbine_id").isNull(), record_value),
        }
    ).drop("_is_object", "_other_id")


def recover_readings(quarantined: DataFrame) -> DataFrame:
    """Recover readings from repairable quarantined records, keeping the rejection ``reason``.

    The object may be wrapped in an array, and its ID may be quoted or spelled ``id``. Since such
    a producer is unreliable, the ID must match the record's partition key.
    """
    unwrapped = F.regexp_replace("record_value", r"(?s)^\s*\[(.*)\]\s*\z", "$1")
    fields = F.from_json("record_value", "map<string, string>")
    payload_id = _try_cast_double(F.coalesce(fields[ID_KEY], fields[ID_KEY.lower()]))
    key = _try_cast_double(F.col("partition_key"))
    matched = quarantined.withColumn("record_value", unwrapped).filter(
        payload_id.eqNullSafe(key)
    )
    # The last occurrence of a duplicate JSON key wins, so appending the corrected ID is enough.
    id_suffix = F.concat(F.lit(f',"{ID_KEY}":'), key, F.lit("}"))
    repaired = F.regexp_replace("record_value", F.lit(r"\}\s*\z"), id_suffix)
    return to_silver(
        matched.withColumn("record_value", repaired), ["sequence_no", "reason"]
    )


def _try_cast_double(text: Column) -> Column:
    return F.when(text.rlike(_DECIMAL_NUMBER), text.try_cast("double"))


def _parse_payloads(
    bronze: DataFrame, keep: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Parse each row into reading columns, plus ``_is_object`` and ``_other_id`` for validation."""
    needs_reparse = payload.needs_reparse("_quick", "record_value", keys)
    values = tokens.get_last_values("_fields", [TIME_KEY, ID_KEY, *keys])
    body = F.struct(
        F.expr("IF(_in_doubt, NULL, get(_quick.bodies, 0)) AS quick"),
        F.when(F.isnotnull("_fields"), values).alias("tokens"),
    )
    parsed = (
        bronze.withColumn("_quick", payload.parse_fast_path("record_value", keys))
        .withColumn("_in_doubt", needs_reparse)
        .withColumn(
            "_careful", F.when(F.col("_in_doubt"), tokens.parse_tokens("record_value"))
        )
        .withColumn("_fields", tokens.extract_payload("_careful"))
        # The generator blocks predicate pushdown. Otherwise a filter on the ID would inline its
        # own copy of the parse expression, and every payload would be parsed twice.
        .select(*keep, F.explode(F.array(body)).alias("body"))
    )

    def numeric_column_sql(key: str, position: int) -> str:
        fallback_sql = tokens.extract_number_sql(f"body.tokens[{position}]")
        return f"coalesce(body.quick.`{key}`, {fallback_sql}) AS `{payload.to_column_name(key)}`"

    raw_timestamp_sql = (
        f"coalesce(body.quick.`{TIME_KEY}`, substring(body.tokens[0], 2))"
    )
    return parsed.selectExpr(
        *keep,
        numeric_column_sql(ID_KEY, 1),
        f"{payload.parse_timestamp_sql(raw_timestamp_sql, 'body.tokens[0]')} AS reading_ts",
        *(numeric_column_sql(key, position) for position, key in enumerate(keys, 2)),
        "body.quick IS NOT NULL OR body.tokens IS NOT NULL AS _is_object",
        "body.tokens[1] AS _other_id",
    )
