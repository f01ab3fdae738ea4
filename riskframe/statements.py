"""Reference SQL statements that define the jobs' expected output.

Where a job can be expressed in SQL, a ``.sql`` file next to its code holds the simplest equivalent query, without
regard for scalability. The tests run these files in DuckDB and compare the results. A ``-- uses: a, b`` directive
lets a statement select from other statements by file name.
"""

from __future__ import annotations

import functools
import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@functools.cache
def _load_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text() for path in Path(__file__).parent.rglob("*.sql")
    }


def _resolve_dependencies(sql: str) -> list[str]:
    """Return the names of the direct and transitive dependencies of ``sql``, in topological order."""
    direct_deps = (
        name for line in _USES_PATTERN.findall(sql) for name in line.split(", ")
    )
    return list(
        dict.fromkeys(
            dep
            for name in direct_deps
            for dep in (*_resolve_dependencies(_load_statements()[name]), name)
        )
    )


def inline_dependencies(sql: str) -> str:
    """Inline a statement's dependencies as CTEs, so that it needs only the raw tables as views."""
    ctes = ",\n".join(
        f"{name} AS (\n{_load_statements()[name]})"
        for name in _resolve_dependencies(sql)
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql


def statement(name: str) -> str:
    """Return the statement in ``<name>.sql`` with its dependencies inlined."""
    return inline_dependencies(_load_statements()[name])


def get_statement_names() -> set[str]:
    """Return the names of all statements, for both jobs and shared intermediate steps."""
    return set(_load_statements())
