"""Helpers for parsing values and identifiers in census files."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, nullif, regexp_extract, when

from lapsecast.functions import ColumnOrName, as_column
from lapsecast.functions.numbers import row_sum

CENSUS_NUMBER_PATTERN = r"^[0-9]+(?:\.[0-9]+)?\z"
GEOID_LEVELS = ("state", "county", "tract")


def census_number(text: ColumnOrName) -> Column:
    """Parse a census estimate. Missing-value sentinels (negative codes, ``*``, ``-``, ``(X)``) become null."""
    text = as_column(text)
    return when(text.rlike(CENSUS_NUMBER_PATTERN), text.try_cast("double"))


def census_total(variables: Iterable[str]) -> Column:
    """Sum several estimates, returning null if any is missing."""
    return row_sum(census_number(variable) for variable in variables)


def geoid_from_index(geo_index: ColumnOrName) -> Column:
    """Join the codes in ``... state:03> county:001> tract:010100``; null if one of them is lacking."""
    codes = (
        regexp_extract(geo_index, f"{level}:([0-9]+)", 1) for level in GEOID_LEVELS
    )
    return concat(*(nullif(code, lit("")) for code in codes))


def variable_range(pattern: str, first: int, last: int) -> list[str]:
    """Return the names of consecutive census variables, e.g. ``variable_range("p008{:03}", 28, 34)``."""
    return [pattern.format(number) for number in range(first, last + 1)]
