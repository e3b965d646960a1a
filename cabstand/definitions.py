"""Reference SQL implementations of the queries.

Each statement is named after its query and stored in a ``sql`` folder next to the query's module.
The statements run on DuckDB against a dataset's tables, favour clarity over speed, and give the
tests independently computed expected results.
"""

import re
from collections.abc import Callable
from inspect import getfile
from pathlib import Path

_SHARED_SQL_DIR = Path(__file__).parent / "operators" / "sql"

# CTEs available to every statement, in dependency order: each may reference earlier ones.
_SHARED_RELATIONS = (
    "joined_trips",
    "joined_reissues",
    "newest_reissues",
    "database_trips",
    "conformed_legacy_trips",
    "csv_zones",
    "csv_records",
    "csv_verdicts",
    "csv_trips",
)


def sql_definition(query: Callable[..., object]) -> str | None:
    """Return self-contained reference SQL for a query, or ``None`` if it has no fixed result."""
    path = Path(getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    if not path.exists():
        return None
    statement = path.read_text(encoding="utf-8")
    ctes = []
    for name in reversed(_SHARED_RELATIONS):
        if any(re.search(rf"\b{name}\b", sql) for sql in (statement, *ctes)):
            body = (_SHARED_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
            ctes.insert(0, f"{name} AS (\n{body})")
    return (
        f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{statement})" if ctes else statement
    )
