"""Helpers for normalizing and classifying names, codes and free text."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    left,
    length,
    lit,
    lower,
    regexp_replace,
    trim,
    when,
    xxhash64,
)

from lapsecast.functions import ColumnOrName, as_column


def code_text(code: ColumnOrName) -> Column:
    """Cast a code to string, stripping a single trailing ``.0`` left over from storing it as a float."""
    text = as_column(code).cast("string")
    return when(text.endswith(".0"), left(text, length(text) - 2)).otherwise(text)


def squeeze_spaces(text: ColumnOrName) -> Column:
    """Collapse each run of ASCII whitespace into a single space and trim both ends."""
    return trim(regexp_replace(text, r"\s+", " "))


def join_name_parts(parts: Iterable[ColumnOrName]) -> Column:
    """Join the parts of a name with single spaces, skipping null and blank parts."""
    return squeeze_spaces(concat_ws(" ", *parts))


def plain_name(name: ColumnOrName) -> Column:
    """Normalize a name by lowercasing it and removing ASCII punctuation and extra whitespace."""
    return squeeze_spaces(regexp_replace(lower(name), r"\p{Punct}", ""))


def flag_name(term: str) -> str:
    """Return the flag column name for a keyword, e.g. ``has_home_repair``."""
    return "has_" + term.replace(" ", "_")


def keyword_flags(text: ColumnOrName, terms: Iterable[str]) -> dict[str, Column]:
    """Build a case-insensitive substring match flag for each term. Null text produces null flags."""
    lowercase_text = lower(text)
    return {flag_name(term): lowercase_text.contains(term.lower()) for term in terms}


def stable_hash(text: ColumnOrName) -> Column:
    """Compute a 64-bit hash that is deterministic across runs and machines. Null input returns null."""
    return when(as_column(text).isNotNull(), xxhash64(text))


def folder_name(*parts: ColumnOrName) -> Column:
    """Build a partition directory name from arbitrary text, sanitized to be valid on any file system.

    Different values can map to the same directory, so the original values should also be stored in the files.
    """
    sanitized = left(
        regexp_replace(concat_ws("-", *parts), r"[^A-Za-z0-9.-]", "_"), lit(120)
    )
    return when(sanitized == "", "_").otherwise(sanitized)
