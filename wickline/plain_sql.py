"""DuckDB SQL reference implementations that the tests compare job results against.

Statements live in ``sql`` directories next to the jobs, each named for what it computes. They are
written for clarity rather than scale. A ``-- uses: a, b`` line includes other statements as CTEs,
and ``a as b`` makes statement ``a`` shadow input table ``b`` in all subsequent statements.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _load_sql_files() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/sql/*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def _resolve_ctes(name: str, alias: str | None = None) -> dict[str, str]:
    """Map CTE names to SQL for a statement and its dependencies, in dependency order."""
    ctes = {}
    for line in _USES_PATTERN.findall(_load_sql_files()[name]):
        for dependency in line.split(", "):
            ctes |= _resolve_ctes(*dependency.split(" as "))
    return ctes | {alias or name: _load_sql_files()[name]}


def statement_names() -> set[str]:
    """Return the names of all statements, including those used only as dependencies."""
    return set(_load_sql_files())


def build_statement(name: str) -> str:
    """Build a self-contained query over views named after the input tables."""
    ctes = (f"{cte_name} AS (\n{sql})" for cte_name, sql in _resolve_ctes(name).items())
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
