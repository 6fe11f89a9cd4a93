"""Numeric helpers that treat null, NaN and infinity as missing values."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    lit,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
)

from lapsecast.functions import ColumnOrName, as_column

BASIS_POINTS = 10_000


def is_finite(value: ColumnOrName) -> Column:
    """Check that a number is neither NaN nor infinite. Relies on Spark ordering NaN above infinity."""
    return F.abs(as_column(value).cast("double")) < float("inf")


def finite(value: ColumnOrName) -> Column:
    """Cast the value to double, replacing NaN and infinity with null."""
    return when(is_finite(value), as_column(value).cast("double"))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND, returning true if there are none."""
    return reduce(operator.and_, conditions, lit(True))


def row_sum(terms: Iterable[Column]) -> Column:
    """Sum columns from left to right, returning null if any term is null."""
    return reduce(operator.add, terms)


def percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is zero."""
    return try_divide(as_column(part) * 100.0, total)


def ratio_or_zero(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide ``numerator`` by ``denominator``, returning 0 if the result is undefined."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division without converting to floating point."""
    return call_function("div", dividend, lit(divisor))


def to_basis_points(percentage: float) -> int:
    """Convert a percentage to basis points (hundredths of a percent)."""
    if not 0 <= percentage <= 100:
        raise ValueError(f"{percentage} is not a percentage")
    return round(percentage * 100)


def top_k_row_count(total_rows: ColumnOrName, k_bp: int) -> Column:
    """Return the number of rows in the top ``k_bp`` basis points of ``total_rows``, rounded down."""
    return integer_divide(as_column(total_rows) * k_bp, BASIS_POINTS)


def exceeds_threshold(
    score: ColumnOrName, threshold: float, inclusive: bool = False
) -> Column:
    """Convert a score to a boolean prediction using a fixed threshold."""
    score = as_column(score)
    return score >= threshold if inclusive else score > threshold


def bucketize(value: ColumnOrName, boundary_cols: Iterable[str]) -> Column:
    """Return the bucket number: 1 plus the count of boundaries strictly below the value, so ties share a bucket."""
    return (
        row_sum(
            (col(boundary) < as_column(value)).cast("int") for boundary in boundary_cols
        )
        + 1
    )


def stable_uniform(keys: Iterable[str], seed: int) -> Column:
    """Return a deterministic pseudo-random number in [0, 1) that depends only on the keys and the seed."""
    return shiftrightunsigned(xxhash64(lit(seed), *keys), 11) / float(2**53)
