"""Reference SQL that specifies each query's expected result, in DuckDB's dialect.

Each statement is stored in the ``sql`` folder of its query's package, and the tests compare their results.
A statement can include another as a subquery with a ``${name}`` placeholder.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def load_sql(name: str) -> str:
    """Load the SQL statement ``name``, recursively expanding its subquery placeholders."""
    path = next(_PACKAGE_DIR.glob(f"*/sql/{name}.sql"), None)
    if path is None:
        raise KeyError(f"No SQL statement is called {name!r}.")
    text = path.read_text(encoding="utf-8")
    return re.sub(r"\$\{(\w+)\}", lambda match: f"(\n{load_sql(match.group(1))})", text)


def list_statement_names() -> set[str]:
    """Return the names of all SQL statements."""
    return {path.stem for path in _PACKAGE_DIR.glob("*/sql/*.sql")}
