"""Schemaless payload parsing, used for audits and for non-canonical payloads.

``from_json`` can return every value as a string, but then ``"4"`` and ``4`` are indistinguishable.
To preserve the type, each JSON string is prefixed with a marker before parsing. The resulting keys
and values are called tokens; the helpers below take the name of a token column.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from gearhum.functions import payload

_STRING_BODY = r'[^"\\]*+(?:\\.[^"\\]*+)*+'
_STRING_MARKER = "s"
# Sentinel key that ends the wrapper array. It has no marker prefix, so a payload cannot forge it.
_END_SENTINEL = "end"


def parse_tokens(raw_json: Column | str) -> Column:
    """Parse a payload into a wrapped token map. Unwrap it with :func:`extract_payload`."""
    marked_json = F.regexp_replace(
        raw_json, f'"({_STRING_BODY})"', f'"{_STRING_MARKER}$1"'
    )
    return payload.parse_wrapped_json(
        marked_json, "map<string, string>", f',{{"{_END_SENTINEL}":0}}'
    )


def extract_payload(parsed_col: str) -> Column:
    """Unwrap a :func:`parse_tokens` result. Return null unless the payload was a single object."""
    bodies = f"{parsed_col}.bodies"
    is_single_object = (
        f"size({bodies}) = 2 AND map_contains_key(get({bodies}, 1), '{_END_SENTINEL}')"
    )
    return F.expr(
        f"IF({parsed_col}.fault IS NULL AND {is_single_object}, {bodies}[0], NULL)"
    )


def get_last_values(map_col: str, keys: Sequence[str]) -> Column:
    """Return an array with the last value of each given key in a token map."""
    marked_keys = ", ".join(f"'{_STRING_MARKER}{key}'" for key in keys)
    matches = f"filter(map_entries({map_col}), entry -> entry.key = key)"
    return F.expr(
        f"transform(array({marked_keys}), key -> try_element_at({matches}, -1).value)"
    )


def deduplicate_entries(map_col: str) -> Column:
    """Return a token map's entries deduplicated by key, keeping the last occurrence."""
    keys = f"map_keys({map_col})"
    entries = f"map_entries({map_col})"
    has_later_duplicate = (
        f"array_contains(slice({keys}, i + 2, size({map_col})), entry.key)"
    )
    return F.expr(f"""IF(size(array_distinct({keys})) = size({map_col}),
               {entries},
               filter({entries}, (entry, i) -> NOT {has_later_duplicate}))""")


def get_json_type(token: str) -> Column:
    return F.expr(f"""CASE
            WHEN {token} IS NULL THEN 'null'
            WHEN startswith({token}, '{_STRING_MARKER}') THEN 'string'
            WHEN startswith({token}, '{{') THEN 'object'
            WHEN startswith({token}, '[') THEN 'array'
            WHEN {token} IN ('true', 'false') THEN 'boolean'
            ELSE 'number'
        END""")


def extract_string(token: str) -> Column:
    """Return the decoded value of a string token, or null for any other type."""
    return F.expr(
        f"IF(startswith({token}, '{_STRING_MARKER}'), substring({token}, 2), NULL)"
    )


def extract_number_sql(token: str) -> str:
    """Return SQL casting a token to double. Non-numbers, including marked strings, yield null."""
    return f"""try_cast(btrim({token}, '"') AS double)"""


def is_nan(token: str) -> Column:
    """Check whether the value was an unquoted NaN, which the parser may return in quotes."""
    return F.expr(f"""{token} IN ('NaN', '"NaN"')""")


def to_json_text(token: str) -> Column:
    """Serialize a token back to JSON, stripping the string markers."""
    content = extract_string(token)
    quoted = F.btrim(F.to_json(F.array(content)), F.lit("[]"))
    cleanup_pattern = f'("){_STRING_MARKER}({_STRING_BODY}")|"(NaN|-?Infinity)"'
    unmarked = F.regexp_replace(token, cleanup_pattern, "$1$2$3")
    return F.coalesce(F.when(content.isNotNull(), quoted), unmarked, F.lit("null"))


def extract_timestamp(token: str) -> Column:
    """Parse a token as a timestamp using the rules of ``payload.parse_timestamp_sql``."""
    number_sql = f"IF(startswith({token}, '{_STRING_MARKER}'), NULL, {token})"
    return F.expr(payload.parse_timestamp_sql(f"substring({token}, 2)", number_sql))
