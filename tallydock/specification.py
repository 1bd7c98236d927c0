"""Load the SQL specifications of the queries.

Each query has a ``.sql`` file next to its code with a reference implementation in DuckDB SQL, written
for clarity rather than scale. Tests compare each query's output against it. A ``{{name}}`` placeholder
refers to the result of the specification with that name.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def expand_sql_template(sql: str) -> str:
    """Replace each ``{{name}}`` placeholder with the named specification as a subquery."""
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_specification(match[1])}\n)", sql
    )


def load_specification(name: str) -> str:
    """Load the named specification as a self-contained SQL query over the input tables."""
    return expand_sql_template(_files()[name].read_text(encoding="utf-8").strip())
