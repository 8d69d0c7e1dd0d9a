"""Reference SQL definitions of job outputs.

Each `.sql` file in this package sits next to its job and defines the expected result in simple
DuckDB SQL that is not optimized for scale. Tests compare job outputs against these queries.
A `-- uses: a, b` line lets a statement reference other statements as tables.
"""

import re
from functools import cache
from pathlib import Path

_USES = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _load_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text("utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }


def has_definition(name: str) -> bool:
    """Return whether a SQL definition exists for `name`."""
    return name in _load_statements()


def _resolve_dependencies(name: str) -> list[str]:
    """Return the transitive dependencies of `name` in topological order."""
    direct_deps = [
        dep
        for line in _USES.findall(_load_statements()[name])
        for dep in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            resolved
            for dep in direct_deps
            for resolved in (*_resolve_dependencies(dep), dep)
        )
    )


def build_definition_query(name: str) -> str:
    """Build the query for `name` with dependencies as CTEs, so it reads only the input tables."""
    statements = _load_statements()
    ctes = ",\n".join(
        f"{dep} AS (\n{statements[dep]})" for dep in _resolve_dependencies(name)
    )
    return (
        f"WITH {ctes}\nSELECT * FROM (\n{statements[name]})"
        if ctes
        else statements[name]
    )
