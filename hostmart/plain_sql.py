"""Reference implementations of the queries in DuckDB SQL.

Each package stores them in its `sql` directory, one file per result. They are written for readability rather than
scale, and the tests validate the Spark jobs against them. A statement may select from the source tables and from
other SQL files by name.
"""

import functools
import re
from pathlib import Path


@functools.cache
def statements() -> dict[str, str]:
    """Return the SQL text of every statement, keyed by name."""
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def build_standalone_sql(name: str) -> str:
    """Build a query that needs only the source tables by inlining its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{statements()[cte_name]})"
        for cte_name in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = [
        table
        for table in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", statements()[name])
        if table in statements()
    ]
    return list(
        dict.fromkeys(
            [
                *(dep for table in direct_deps for dep in _resolve_dependencies(table)),
                name,
            ]
        )
    )
