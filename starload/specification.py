"""Reference SQL that defines each named query's expected result, for documentation and tests.

Each statement is stored in ``sql/<query name>.sql`` next to its query. It targets DuckDB, reads
views named after the stored tables, and shares no logic with the Spark code. An
``-- include <path>`` line inlines a shared SQL fragment; the path is relative to this package.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"^-- include (\S+)\n", re.MULTILINE)


def get_reference_sql(query: Callable) -> str | None:
    """Return a query's reference SQL, or None if nondeterministic or not expressible in SQL."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return _expand_includes(path) if path.exists() else None


def _expand_includes(path: Path) -> str:
    sql = path.read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(
        lambda match: _expand_includes(Path(__file__).parent / match[1]), sql
    )
