"""Reference implementations of the queries in DuckDB SQL.

The statements express each rule without regard for scalability, and the tests compare the Spark
results against them. They read input tables by name, and `${name}` includes another statement.
"""

import re
from pathlib import Path

_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}


def has_sql(name: str) -> bool:
    """Return whether a SQL statement with the given name exists."""
    return name in _FILES


def load_sql(name: str) -> str:
    """Load the named SQL statement, recursively expanding its includes into subqueries."""
    template = _FILES[name].read_text(encoding="utf-8")
    return re.sub(r"\$\{(\w+)\}", lambda match: f"(\n{load_sql(match[1])})", template)
