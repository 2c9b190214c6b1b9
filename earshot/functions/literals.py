"""Strict parsing of strings into column types.

A plain cast is too lenient for ingestion: it accepts '2026' as a date and '1e3' as a number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import trim, when

_INTEGER = "[+-]?[0-9]+"
_DAY = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = "([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"

# Regex for the accepted format of each type, excluding leading and trailing spaces.
LITERAL_PATTERNS = {
    "int": _INTEGER,
    "bigint": _INTEGER,
    "double": rf"{_INTEGER}(\.[0-9]+)?",
    "date": _DAY,
    "timestamp_ntz": f"{_DAY}( {_TIME})?",
}


def parse_literal(text: Column, type_name: str) -> Column:
    """Parse `text` as `type_name`, returning null if it is malformed, out of range or an invalid date."""
    if type_name == "string":
        return text
    return when(
        text.rlike(rf"\A *{LITERAL_PATTERNS[type_name]} *\z"),
        trim(text).try_cast(type_name),
    )
