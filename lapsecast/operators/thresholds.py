"""Exact evaluation of every candidate split threshold of a feature."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, lit, log2, try_divide

from lapsecast.operators.ranking import with_running_totals

SPLIT_METRICS = ("impurity", "left_rows", "right_rows", "left_rate", "right_rate")


def evaluate_thresholds(
    counts: DataFrame,
    by: Sequence[str],
    criterion: str = "gini",
    max_cardinality: int | None = None,
) -> DataFrame:
    """Compute :data:`SPLIT_METRICS` for each ``threshold``, with values at or below it on the left side.

    ``counts`` has one row per ``by`` group and distinct value (``threshold``), with the count or weight of all
    rows (``rows``) and of positive labels (``ones``). ``max_cardinality`` is an upper bound on a feature's
    distinct value count, if known. The maximum value is excluded because it leaves the right side empty.
    """
    left_rows = col("running_rows")
    left_positives = col("running_ones")
    right_rows = col("total_rows") - left_rows
    right_positives = col("total_ones") - left_positives
    left_rate = _clamped_ratio(left_positives, left_rows)
    right_rate = _clamped_ratio(right_positives, right_rows)
    weighted_impurity = left_rows * _impurity(
        left_rate, criterion
    ) + right_rows * _impurity(right_rate, criterion)
    metrics = (
        try_divide(weighted_impurity, "total_rows"),
        left_rows,
        right_rows,
        left_rate,
        right_rate,
    )
    value_counts = counts.withColumn("values", lit(1))
    cumulative = with_running_totals(
        value_counts, by, ["threshold"], ["rows", "ones", "values"], max_cardinality
    )
    splits = cumulative.where(col("running_values") < col("total_values"))
    return splits.select(
        *by,
        "threshold",
        *(metric.alias(name) for name, metric in zip(SPLIT_METRICS, metrics))
    )


def _clamped_ratio(numerator: Column, denominator: Column) -> Column:
    """Return the ratio clamped to [0, 1], since differences of summed weights can have rounding errors."""
    return least(greatest(try_divide(numerator, denominator), lit(0.0)), lit(1.0))


def _impurity(rate: Column, criterion: str) -> Column:
    if criterion == "gini":
        return 2 * rate * (1 - rate)
    return -coalesce(rate * log2(rate) + (1 - rate) * log2(1 - rate), lit(0.0))
