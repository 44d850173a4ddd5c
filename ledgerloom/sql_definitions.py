"""Reference SQL definitions of the queries, in the DuckDB dialect.

The definitions favor clarity over scalability, and the tests compare each query against its
definition. Each is stored in the ``sql`` folder of the package it describes. In a definition,
``{{name}}`` includes ``name.sql``, and ``{{name x}}`` also substitutes ``x`` for its ``$1``.
"""

import re
from pathlib import Path

_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_INCLUDE = re.compile(r"\{\{(\w+)(?: ([^{}]+))?\}\}")


def sql_definition(name: str) -> str:
    """Load the named SQL definition and recursively expand its includes."""

    def expand_include(match: re.Match[str]) -> str:
        sql = sql_definition(match[1])
        return f"({sql if match[2] is None else sql.replace('$1', match[2])})"

    return _INCLUDE.sub(expand_include, _FILES[name].read_text(encoding="utf-8"))


def has_sql_definition(name: str) -> bool:
    """Return whether the named SQL definition exists. Estimates and trained models have none."""
    return name in _FILES
