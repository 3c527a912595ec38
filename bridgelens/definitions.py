"""Reference SQL definitions of the queries.

Each package stores its definitions in its `sql` folder. They use the DuckDB dialect and are
written for clarity rather than scale. They document the metrics, and the tests validate the Spark
jobs against them.
"""

import re
from functools import cache
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)\}")


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_sql_definition(name: str) -> bool:
    """Return whether a query has a SQL definition. Approximate queries and ML models have none."""
    return name in _files()


def load_sql_definition(name: str) -> str:
    """Load a query's SQL, recursively inlining each `${other}` reference as a subquery."""
    sql = _files()[name].read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(
        lambda match: f"(\n{load_sql_definition(match[1])})", sql
    )
