"""Loads the DuckDB reference queries that are stored next to the reports and compute their results independently.

Each file contains one SELECT over the input tables. Its ``-- uses:`` line lists the files it
depends on, which ``build_statement`` prepends as CTEs. The files are used by tests in a source
checkout and are not installed with the package.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from pathlib import Path

_PACKAGE = Path(__file__).parent
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load(*extra_folders: Path) -> dict[str, str]:
    """Return the SQL text of every statement, keyed by name."""
    folders = (
        _PACKAGE / "plans" / "sql",
        _PACKAGE / "streaming" / "sql",
        *extra_folders,
    )
    return {
        path.stem: path.read_text(encoding="utf-8")
        for folder in folders
        for path in sorted(folder.glob("*.sql"))
    }


def _resolve_dependencies(name: str, statements: Mapping[str, str]) -> list[str]:
    deps = [
        dep
        for line in _USES_PATTERN.findall(statements[name])
        for dep in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            [
                *(
                    subdep
                    for dep in deps
                    for subdep in _resolve_dependencies(dep, statements)
                ),
                *deps,
            ]
        )
    )


def build_statement(name: str, statements: Mapping[str, str] | None = None) -> str:
    """Build an executable statement for the named query, with its dependencies as CTEs."""
    statements = statements or load()
    ctes = ",\n".join(
        f"{cte} AS (\n{statements[cte]})"
        for cte in [*_resolve_dependencies(name, statements), name]
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
