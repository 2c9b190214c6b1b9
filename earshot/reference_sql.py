"""Load the DuckDB reference SQL stored alongside each query to cross-check its results."""

from __future__ import annotations

import re
from importlib.resources import files

_INCLUDE_PATTERN = re.compile(r"^-- include: (?:(\w+)\.)?(\w+)$", re.MULTILINE)


def load_reference_sql(package: str, name: str) -> str:
    """Read `<package>/sql/<name>.sql` and recursively expand its `-- include:` directives."""
    sql = (files("earshot") / package / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )
    return _INCLUDE_PATTERN.sub(
        lambda match: load_reference_sql(match[1] or package, match[2]), sql
    )
