"""Reference implementations of the queries in plain DuckDB SQL.

The statements are stored in each package's ``sql`` directory. They favour clarity over scalability,
and the tests validate the Spark results against them. ``{{name}}`` includes another file.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_sql(name: str) -> bool:
    """Return whether a SQL file with this name exists."""
    return name in _SQL_FILES


def load_sql(name: str) -> str:
    """Load a SQL statement and expand its includes. It expects views named after the tables."""
    template = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)\}\}", lambda match: f"(\n{load_sql(match[1])})", template)
