"""Column expressions for string length limits, case folding and tokenization."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    expr,
    length,
    lit,
    lower,
    regexp_extract_all,
    rtrim,
    split,
    translate,
)


def too_long(text: Column | str, limit: int) -> Column:
    """Check whether text exceeds `limit` characters, ignoring trailing spaces. Null text returns null."""
    return length(rtrim(text)) > limit


def trim_excess_spaces(column: str, limit: int) -> Column:
    """Truncate text to `limit` if the excess is only trailing spaces; otherwise leave it unchanged."""
    return expr(trim_excess_spaces_sql(column, limit))


def trim_excess_spaces_sql(column: str, limit: int) -> str:
    """Return `trim_excess_spaces` as a SQL string, for use within a larger expression."""
    return (
        f"IF(octet_length({column}) > {limit} AND length(rtrim({column})) <= {limit},"
        f" left({column}, {limit}), {column})"
    )


def lower_ascii(text: Column | str) -> Column:
    """Lowercase ASCII letters only, so the result is locale-independent."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def words(text: Column | str) -> Column:
    """Split text on spaces into non-empty tokens, with ASCII letters lowercased."""
    return array_remove(split(lower_ascii(text), " "), "")


def extract_terms(text: Column | str) -> Column:
    """Extract lowercase words for models, dropping numbers and punctuation. Null gives an empty array."""
    return regexp_extract_all(lower(coalesce(text, lit(""))), lit(r"[\p{L}\p{M}']+"), 0)
