"""Reference implementations of the plans in DuckDB SQL, used by the tests to verify results.

Each file is one SELECT over the input tables. A ``-- with: a, b`` directive makes the queries in
``a.sql`` and ``b.sql`` available as CTEs.
"""

import re
from importlib.resources import files

_WITH_LINE = re.compile(r"^-- with: (.+)$", re.MULTILINE)


def load_sql(name: str) -> str:
    """Return the query in ``name.sql`` with its dependencies inlined as CTEs."""
    cte_names = dict.fromkeys(_resolve_dependencies(name))
    if not cte_names:
        return _read_sql_file(name)
    cte_definitions = ",\n".join(
        f"{cte} AS (\n{_read_sql_file(cte)})" for cte in cte_names
    )
    return f"WITH {cte_definitions}\nSELECT * FROM (\n{_read_sql_file(name)})"


def _read_sql_file(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def _resolve_dependencies(name: str) -> list[str]:
    """Return the query's direct and transitive dependencies in topological order."""
    directive = _WITH_LINE.search(_read_sql_file(name))
    direct_deps = directive[1].split(", ") if directive else []
    return [cte for dep in direct_deps for cte in (*_resolve_dependencies(dep), dep)]
