"""Reference SQL queries for validating job output with DuckDB.

Each ``sql/<name>.sql`` file is stored next to the code it describes. A ``-- uses: a, b`` directive makes the results
of ``a.sql`` and ``b.sql`` available as CTEs with those names.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_USES_DIRECTIVE = "-- uses:"


@cache
def available() -> dict[str, Path]:
    """Return the path of each SQL file, keyed by statement name."""
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def build_statement(name: str) -> str:
    """Build a self-contained query with all of its dependencies inlined as CTEs."""
    ctes = ",\n".join(
        f"{cte} AS (\n{available()[cte].read_text('utf-8')})"
        for cte in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    lines = available()[name].read_text("utf-8").splitlines()
    deps = [
        part.strip()
        for line in lines
        if line.startswith(_USES_DIRECTIVE)
        for part in line.removeprefix(_USES_DIRECTIVE).split(",")
    ]
    return list(
        dict.fromkeys(
            [*(cte for dep in deps for cte in _resolve_dependencies(dep)), name]
        )
    )
