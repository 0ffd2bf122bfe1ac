"""Reference SQL, in DuckDB's dialect, that defines the expected query results.

Each statement lives in the ``sql`` directory next to the code it describes, and the tests compare
the two. Statements can be composed with two header comments:

* ``-- uses: a, b`` exposes the statements ``a`` and ``b`` as CTEs;
* ``-- with: t = c`` overrides input table ``t`` with statement ``c``, including in dependencies.
"""

import re
from functools import cache
from pathlib import Path


def statement(name: str) -> str:
    """Return the SQL statement ``name`` with its dependencies included as CTEs."""
    return _expand_statement(name, provided=[])


def _expand_statement(name: str, provided: list[str]) -> str:
    sql = _read_sql(name)
    overrides = dict(entry.split(" = ") for entry in _parse_header_list(name, "with"))
    # Outer CTEs were derived from the original tables, so they cannot be reused with overrides.
    in_scope = [] if overrides else list(provided)
    ctes = {}
    for dep in _resolve_dependencies(name):
        if dep not in in_scope:
            ctes[dep] = _expand_statement(dep, in_scope)
            in_scope.append(dep)
    sql = _prepend_ctes(ctes, sql)
    return _prepend_ctes(
        {table: statement(override) for table, override in overrides.items()}, sql
    )


def _resolve_dependencies(name: str) -> list[str]:
    """List the dependencies that share the input tables of ``name``, in topological order."""
    deps = []
    for dep in _parse_header_list(name, "uses"):
        deps += (
            [dep]
            if _parse_header_list(dep, "with")
            else [*_resolve_dependencies(dep), dep]
        )
    return list(dict.fromkeys(deps))


def _prepend_ctes(ctes: dict[str, str], sql: str) -> str:
    if not ctes:
        return sql
    definitions = ",\n".join(
        f"{name} AS MATERIALIZED (\n{query})" for name, query in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM (\n{sql})\n"


def _parse_header_list(name: str, directive: str) -> list[str]:
    match = re.search(rf"^-- {directive}: (.+)$", _read_sql(name), re.MULTILINE)
    return match[1].split(", ") if match else []


@cache
def _read_sql(name: str) -> str:
    (path,) = Path(__file__).parent.glob(f"*/sql/{name}.sql")
    return path.read_text(encoding="utf-8")
