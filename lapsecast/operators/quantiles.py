"""Exact quantiles that, unlike Spark's ``percentile``, do not collect a column's values in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, when

from lapsecast.functions.numbers import finite
from lapsecast.operators.ranking import with_running_totals

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def melt(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric ``columns`` into rows of ``column_name`` and ``value``, dropping missing values."""
    unpivoted = df.unpivot(
        list(id_columns),
        [finite(column).alias(column) for column in columns],
        "column_name",
        "value",
    )
    return unpivoted.where(col("value").isNotNull())


def exact_quantiles(
    df: DataFrame,
    column: str,
    by: Sequence[str] = (),
    probabilities: Mapping[str, float] = QUARTILES,
) -> DataFrame:
    """Compute linearly interpolated quantiles, returning one row per group and one column per named probability.

    Missing values are ignored. Values are pre-aggregated into counts, so only distinct values are sorted.
    """
    counts = (
        df.groupBy(*by, finite(column).alias("_value"))
        .count()
        .where(col("_value").isNotNull())
    )
    cumulative_counts = with_running_totals(counts, by, ["_value"], ["count"])

    def value_at_rank(rank: Column) -> Column:
        return F.min(when(col("running_count") > rank, col("_value")))

    def quantile(probability: float) -> Column:
        rank = (col("total_count") - 1) * probability
        lower = value_at_rank(floor(rank))
        upper = value_at_rank(ceil(rank))
        return lower + (upper - lower) * F.max(rank - floor(rank))

    return cumulative_counts.groupBy(*by).agg(
        *(
            quantile(probability).alias(name)
            for name, probability in probabilities.items()
        )
    )


def column_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    probabilities: Mapping[str, float] = QUARTILES,
) -> DataFrame:
    """Compute :func:`exact_quantiles` for several columns in one job, with one row per group and ``column_name``."""
    return exact_quantiles(
        melt(df, columns, by), "value", [*by, "column_name"], probabilities
    )
