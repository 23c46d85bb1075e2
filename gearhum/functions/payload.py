"""Parsing and validation rules for sensor payloads, each a single serialized JSON object.

``from_json`` alone is too permissive for data quality checks: it ignores trailing content, accepts
the string ``"NaN"`` as a number, and parses ``"2024"`` as a timestamp. These expressions add
stricter validation with little overhead for well-formed payloads.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Keys that producers are expected to send (case-sensitive).
MEASURE_KEYS = ("AN3", "AN4", "AN5", "AN6", "AN7", "AN8", "AN9", "AN10", "SPEED")
ID_KEY = "ID"
TIME_KEY = "TIMESTAMP"
DECLARED_KEYS = (*MEASURE_KEYS, "TORQUE", ID_KEY, TIME_KEY)

_ISO_MINUTE = r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d"
_ISO_SECONDS = r":\d\d(?:\.\d+)?"
_ISO_ZONE = r"Z|[+-]\d\d(?::?\d\d)?"
_ISO_COMPLETE = rf"^{_ISO_MINUTE}{_ISO_SECONDS}(?:{_ISO_ZONE})\z"
_ISO_PARTS = rf"^({_ISO_MINUTE})({_ISO_SECONDS})?({_ISO_ZONE})?\z"
_PLAIN_NUMBER = r"-?+(?:0|[1-9]\d{0,17}+)(?:\.\d{1,20}+)?+"
_CANONICAL_FIELDS_PATTERN = "".join(
    f'"{key}":{_PLAIN_NUMBER},' for key in DECLARED_KEYS if key != TIME_KEY
)
_CANONICAL_PAYLOAD_PATTERN = rf'^\{{{_CANONICAL_FIELDS_PATTERN}"{TIME_KEY}":"({_ISO_MINUTE}{_ISO_SECONDS}Z)"\}}\z'
# Valid SQL timestamp range (years 1 to 9999) in epoch seconds.
_FIRST_SECOND = -62_135_596_800
_LAST_SECOND = 253_402_300_799


def to_column_name(key: str) -> str:
    """Map a payload key to its table column name."""
    return {ID_KEY: "turbine_id", TIME_KEY: "reading_ts"}.get(key.upper(), key.lower())


def is_canonical_payload(raw_json: Column | str) -> Column:
    """Check whether a payload has exactly the declared keys, in order, with parseable values.

    Most payloads do, so this single regex match is enough to validate all their fields.
    """
    timestamp_str = F.regexp_extract(raw_json, _CANONICAL_PAYLOAD_PATTERN, 1)
    return F.isnotnull(timestamp_str.try_cast("timestamp"))


def parse_wrapped_json(
    raw_json: Column | str, body_type: str, suffix: str = ""
) -> Column:
    """Parse ``raw_json`` followed by ``suffix`` as the ``bodies`` array of a wrapper object.

    Wrapping forces the parser to consume the entire input. ``fault`` is set for corrupt records.
    """
    wrapped_json = F.concat(F.lit('{"bodies":['), raw_json, F.lit(f"{suffix}]}}"))
    options = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "fault"}
    return F.from_json(
        wrapped_json, f"bodies array<{body_type}>, fault string", options
    )


def parse_fast_path(raw_json: Column | str, keys: Sequence[str]) -> Column:
    """Parse a payload's ID, timestamp and given numeric keys without strict type validation."""
    numeric_fields = ", ".join(f"`{key}`: double" for key in (ID_KEY, *keys))
    return parse_wrapped_json(
        raw_json, f"struct<{numeric_fields}, `{TIME_KEY}`: string>"
    )


def needs_reparse(parsed_col: str, raw_col: str, keys: Sequence[str]) -> Column:
    """Check whether the :func:`parse_fast_path` result in ``parsed_col`` may be incorrect.

    This applies if a value had an unexpected type, if NaN, infinity or epoch seconds may have been
    quoted, or if ``raw_col`` contains a bracket that could close the wrapper array.
    """
    body = f"get({parsed_col}.bodies, 0)"
    abs_values = ", ".join(f"abs({body}.`{key}`)" for key in (ID_KEY, *keys))
    return F.expr(f"""({parsed_col}.fault IS NOT NULL
             OR size({parsed_col}.bodies) != 1
             OR contains({raw_col}, ']')
             OR greatest(0D, {abs_values}) >= double('inf')
             OR NOT contains({body}.`{TIME_KEY}`, ':')) IS TRUE""")


def parse_timestamp_sql(text_sql: str, number_sql: str) -> str:
    """Return SQL that parses a timestamp from a string, falling back to a JSON number's digits.

    Both arguments are SQL expressions. Strings must be ISO 8601 datetimes and default to UTC if
    they have no zone. Numbers must be integer epoch seconds. Anything else yields null.
    """
    minute, second, zone = (
        f"regexp_extract({text_sql}, r'{_ISO_PARTS}', {n})" for n in (1, 2, 3)
    )
    normalized = f"{minute} || IF({second} = '', ':00', {second}) || IF({zone} = '', 'Z', {zone})"
    epoch_seconds = f"try_cast({number_sql} AS bigint)"
    return f"""CASE
        WHEN {text_sql} RLIKE r'{_ISO_COMPLETE}' THEN try_cast({text_sql} AS timestamp)
        WHEN {text_sql} RLIKE r'{_ISO_PARTS}' THEN try_cast({normalized} AS timestamp)
        WHEN {epoch_seconds} >= {_FIRST_SECOND} AND {epoch_seconds} <= {_LAST_SECOND}
            THEN timestamp_seconds({epoch_seconds})
    END"""
