"""Quoting helpers for SQL identifiers and string literals."""


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return f"`{name.replace('`', '``')}`"


def string_sql(text: object) -> str:
    """Return ``text`` as an escaped SQL string literal."""
    return "'{}'".format(str(text).replace("\\", "\\\\").replace("'", "\\'"))
