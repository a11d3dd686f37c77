"""Reference SQL that defines each query's result, independently of its Spark implementation.

A query ``package.queries.name`` is defined by ``package/sql/name.sql``, written for DuckDB over
views named after the dataset's tables. An ``-- include: package/name`` line expands to common table
expressions that several definitions share.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_INCLUDE = re.compile(r"^-- include: (\w+)/(\w+)$", re.MULTILINE)
_LIBRARY = Path(__file__).parent


def definition(query: Callable) -> str | None:
    """Return the reference SQL for ``query``, or None for approximate queries, which have none."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return _expand_includes(path) if path.exists() else None


def _expand_includes(path: Path) -> str:
    return _INCLUDE.sub(
        lambda match: _expand_includes(_LIBRARY / match[1] / "sql" / f"{match[2]}.sql"),
        path.read_text("utf-8"),
    )
