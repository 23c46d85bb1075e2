"""UTC date and time helpers, based on epoch time to be independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 60 * SECONDS_PER_MINUTE
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR
MICROS_PER_SECOND = 1_000_000


def utc_date(col_name: str) -> Column:
    """Return the UTC date of a timestamp column."""
    return F.expr(
        f"date_from_unix_date(int(floor(unix_seconds({col_name}) / {SECONDS_PER_DAY})))"
    )


def floor_timestamp(col_name: str, seconds: int) -> Column:
    """Round a timestamp column down to a multiple of ``seconds`` since the epoch."""
    return F.expr(
        f"timestamp_seconds(floor(unix_seconds({col_name}) / {seconds}) * {seconds})"
    )


def as_utc_sql(ntz_sql: str) -> str:
    """Return SQL that converts a ``TIMESTAMP_NTZ`` to a timestamp, interpreting it as UTC."""
    epoch = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
    return f"timestamp_micros(timestampdiff(MICROSECOND, {epoch}, {ntz_sql}))"


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact duration from ``start`` to ``end`` in microseconds."""
    return F.unix_micros(end) - F.unix_micros(start)
