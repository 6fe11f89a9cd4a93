"""Column transformations for data cleaning and feature preprocessing.

Statistics are computed per ``by`` group to prevent leakage between train and test sets.
A numeric value is considered missing if it is null, NaN or infinite.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial, reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    coalesce,
    col,
    greatest,
    least,
    lit,
    stddev_pop,
    struct,
    try_add,
    try_divide,
    when,
)
from pyspark.sql.types import DoubleType, FloatType

from lapsecast.functions.numbers import all_of, finite, is_finite
from lapsecast.functions.text import stable_hash
from lapsecast.operators.joins import (
    salted_lookup_join,
    with_group_stats,
    join_group_summary,
)
from lapsecast.operators.quantiles import column_quantiles
from lapsecast.operators.ranking import with_rank
from lapsecast.session import run_in_parallel
from lapsecast.sources.workspace import with_size_stats

Step = Callable[[DataFrame], DataFrame]


def apply_steps(rows: DataFrame, steps: Iterable[Step]) -> DataFrame:
    """Apply the transformation steps to a DataFrame in order."""
    return reduce(DataFrame.transform, steps, rows)


def is_present(rows: DataFrame, column: str) -> Column:
    """Return whether the column's value is non-missing. The result is never null."""
    is_float = isinstance(rows.schema[column].dataType, (DoubleType, FloatType))
    return (
        col(column).isNotNull() & is_finite(column)
        if is_float
        else col(column).isNotNull()
    )


def is_complete(rows: DataFrame, columns: Iterable[str]) -> Column:
    """Return whether the row has no missing values in the given columns."""
    return all_of(is_present(rows, column) for column in columns)


def fill_with_values(rows: DataFrame, values: Mapping[str, Any]) -> DataFrame:
    """Fill missing values with a constant per column."""
    return rows.withColumns(
        {
            column: when(is_present(rows, column), col(column)).otherwise(value)
            for column, value in values.items()
        }
    )


def _fill_from_summary(
    rows: DataFrame, fill_values: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    imputed_cols = {
        column: coalesce(finite(column), col("_fills")[index])
        for index, column in enumerate(columns)
    }
    return (
        join_group_summary(rows, fill_values, by)
        .withColumns(imputed_cols)
        .drop("_fills")
    )


def fill_with_mean(
    rows: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Impute missing values with the column mean. A column with no valid values stays null."""
    means = rows.groupBy(*by).agg(
        array(*(avg(finite(column)) for column in columns)).alias("_fills")
    )
    return _fill_from_summary(rows, means, columns, by)


def fill_with_median(
    rows: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Impute missing values with the exact column median. A column with no valid values stays null."""
    medians = column_quantiles(rows, columns, by, {"median": 0.5})
    median_exprs = (
        F.max(when(col("column_name") == column, col("median"))) for column in columns
    )
    return _fill_from_summary(
        rows,
        medians.groupBy(*by).agg(array(*median_exprs).alias("_fills")),
        columns,
        by,
    )


def _scale_by_max(value: Column, stats: Column) -> Column:
    return try_divide(value, stats["high"])


def _z_score(value: Column, stats: Column) -> Column:
    is_constant = stats["low"] == stats["high"]
    return when(is_constant, value - stats["low"]).otherwise(
        try_divide(value - stats["mean"], stats["spread"])
    )


_SCALINGS = {"scaled": _scale_by_max, "z": _z_score}


def rescale(
    rows: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    methods: Sequence[str] = tuple(_SCALINGS),
) -> DataFrame:
    """Add ``<column>_scaled`` (the value divided by the maximum) and ``<column>_z`` (its population z-score)."""
    agg_funcs = {"low": F.min, "high": F.max, "mean": avg, "spread": stddev_pop}
    stats = (
        struct(*(func(finite(column)).alias(name) for name, func in agg_funcs.items()))
        for column in columns
    )
    scaled_cols = {
        f"{column}_{method}": _SCALINGS[method](finite(column), col("_stats")[index])
        for index, column in enumerate(columns)
        for method in methods
    }
    return (
        with_group_stats(rows, by, _stats=array(*stats))
        .withColumns(scaled_cols)
        .drop("_stats")
    )


def standardize(
    rows: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Replace the columns with their z-scores. A constant column becomes 0."""
    z_scores = {column: col(f"{column}_z") for column in columns}
    return rescale(rows, columns, by, ["z"]).withColumns(z_scores).select(*rows.columns)


def binarize(
    rows: DataFrame, column: str, true_value: Any, output_col: str | None = None
) -> DataFrame:
    """Add an indicator (``<column>_binary``) that is 1 for ``true_value`` and 0 otherwise, including for null."""
    return rows.withColumn(
        output_col or f"{column}_binary", col(column).eqNullSafe(true_value).cast("int")
    )


def hash_text(rows: DataFrame, column: str, output_col: str | None = None) -> DataFrame:
    """Add a stable 64-bit hash (``<column>_hashed``), which encodes text without a vocabulary."""
    return rows.withColumn(output_col or f"{column}_hashed", stable_hash(column))


def ordinal_encode(
    rows: DataFrame,
    output_cols: Mapping[str, str],
    keys: Sequence[str],
    learn_from: DataFrame | None = None,
) -> DataFrame:
    """Encode each column as the 0-based index of its value among the sorted distinct values.

    ``output_cols`` maps input to output column names, and ``keys`` identify a row. The vocabulary is built from
    ``learn_from`` (default: ``rows``) and may be as large as the row count. Null and unseen values map to -1.
    """
    source = rows if learn_from is None else learn_from

    def build_lookup(column: str) -> DataFrame:
        ranked = with_rank(source.select(column).dropna().distinct(), [], [column])
        return with_size_stats(
            ranked.select(column, (col("rank") - 1).alias(output_cols[column]))
        )

    lookups = run_in_parallel(
        rows.sparkSession, [partial(build_lookup, column) for column in output_cols]
    )
    for column, lookup in zip(output_cols, lookups):
        rows = salted_lookup_join(rows, lookup, [column], keys, like=source)
    return rows.fillna(-1, list(output_cols.values()))


def _with_bin(
    rows: DataFrame,
    column: str,
    by: Sequence[str],
    output_col: str | None,
    bin_index: Column,
) -> DataFrame:
    with_bounds = with_group_stats(
        rows, by, _low=F.min(finite(column)), _high=F.max(finite(column))
    )
    return with_bounds.withColumn(output_col or f"{column}_bin", bin_index).drop(
        "_low", "_high"
    )


def bin_by_width(
    rows: DataFrame,
    column: str,
    width: float,
    output_col: str | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add the value's 1-based bin index (``<column>_bin``) using fixed-width, right-closed bins.

    Edges start at the minimum and increase by ``width`` while below the maximum. The minimum itself and
    values beyond the last edge get a null bin.
    """
    value = finite(column)

    def bin_edge(bin_index: Column) -> Column:
        return col("_low") + bin_index * float(width)

    # Floating-point rounding can push the quotient across an edge, so correct it against the actual edges.
    estimate = ceil((value - col("_low")) / width)
    bin_index = try_add(
        estimate,
        (value > bin_edge(estimate)).cast("int")
        - (value <= bin_edge(estimate - 1)).cast("int"),
    )
    return _with_bin(
        rows,
        column,
        by,
        output_col,
        when((bin_index >= 1) & (bin_edge(bin_index) < col("_high")), bin_index),
    )


def bin_by_count(
    rows: DataFrame,
    column: str,
    num_bins: int,
    output_col: str | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add the value's 1-based bin index using ``num_bins`` equal-width, right-closed bins."""
    raw_index = ceil(
        try_divide(
            num_bins * (finite(column) - col("_low")), col("_high") - col("_low")
        )
    )
    bin_index = when(
        is_finite(column), least(greatest(raw_index, lit(1)), lit(num_bins))
    )
    return _with_bin(rows, column, by, output_col, bin_index.cast("int"))
