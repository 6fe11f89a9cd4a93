"""Profiling of numeric columns: summary statistics, correlations, histograms, outliers and best split thresholds."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    covar_pop,
    floor,
    greatest,
    inline_outer,
    least,
    lit,
    percentile_approx,
    posexplode,
    posexplode_outer,
    stddev_pop,
    stddev_samp,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import NumericType

from lapsecast.functions.numbers import finite
from lapsecast.operators.joins import (
    first_per_key,
    with_group_stats,
    join_group_summary,
)
from lapsecast.operators.quantiles import QUARTILES, column_quantiles, melt
from lapsecast.operators.thresholds import SPLIT_METRICS, evaluate_thresholds
from lapsecast.sources.workspace import materialize

FENCE_TOLERANCE = 1e-9


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of a DataFrame's numeric columns."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def _aggregate_per_column(
    df: DataFrame,
    aggregates: Mapping[str, Mapping[str, Column]],
    by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate the non-missing values of all columns in one pass, returning one row per group and ``column_name``."""
    finite_values = df.select(
        *by, *(finite(column).alias(column) for column in aggregates)
    )
    structs = (
        struct(
            lit(column).alias("column_name"),
            *(expr.alias(name) for name, expr in exprs.items()),
        )
        for column, exprs in aggregates.items()
    )
    return (
        finite_values.groupBy(*by)
        .agg(array(*structs).alias("_columns"))
        .select(*by, inline_outer("_columns"))
    )


def summarize(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact quartiles of each column's non-missing values."""

    def summary_aggs(column: str) -> dict[str, Column]:
        return {
            "value_count": count(column),
            "mean_value": avg(column),
            "std_value": stddev_samp(column),
            "min_value": F.min(column),
            "max_value": F.max(column),
        }

    summary = _aggregate_per_column(
        df, {column: summary_aggs(column) for column in columns}
    )
    summary = summary.join(column_quantiles(df, columns), "column_name", "left")
    return summary.select(
        "column_name",
        "value_count",
        "mean_value",
        "std_value",
        "min_value",
        *QUARTILES,
        "max_value",
    )


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation for each ordered pair of columns, over the rows that have both values."""
    num_columns = len(columns)
    value_pairs = (
        df.select(array(*map(finite, columns)).alias("values"))
        .select("values", posexplode_outer("values").alias("i", "x"))
        .select("i", "x", posexplode_outer("values").alias("j", "y"))
        .where((col("i") <= col("j")) & col("x").isNotNull() & col("y").isNotNull())
    )
    # Rounding can give a constant column a tiny variance, so detect constants by comparing min and max.
    both_vary = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    coefficient = when(
        both_vary, try_divide(covar_pop("x", "y"), stddev_pop("x") * stddev_pop("y"))
    )
    upper_triangle = value_pairs.groupBy(
        (col("i") * num_columns + col("j")).alias("cell")
    ).agg(count("*").alias("pair_count"), coefficient.alias("correlation"))
    names = lit(list(columns))
    i = floor(col("id") / num_columns)
    j = col("id") % num_columns
    matrix = df.sparkSession.range(
        0, num_columns * num_columns, numPartitions=1
    ).select(
        names[i].alias("column_a"),
        names[j].alias("column_b"),
        (least(i, j) * num_columns + greatest(i, j)).alias("cell"),
    )
    return (
        matrix.join(upper_triangle, "cell", "left")
        .drop("cell")
        .fillna({"pair_count": 0})
    )


def compute_histograms(
    df: DataFrame, columns: Sequence[str], bins: int = 10, by: Sequence[str] = ()
) -> DataFrame:
    """Count values in equal-width bins from each column's min to max. Bins are left-closed; the last includes the max.

    Empty bins are included. A constant column gets a range of width 1 centered on its value.
    """
    keys = [*by, "column_name"]
    min_value = F.min("value")
    max_value = F.max("value")
    padding = when(min_value == max_value, 0.5).otherwise(0.0)
    values = with_group_stats(
        melt(df, columns, by), keys, low=min_value - padding, high=max_value + padding
    )
    value_range = col("high") - col("low")
    bin_index = least(
        floor(try_divide(bins * (col("value") - col("low")), value_range)),
        lit(bins - 1),
    )
    return (
        values.withColumn("bin", bin_index)
        .groupBy(*keys, "low", "high")
        .agg(array(*(count_if(col("bin") == i) for i in range(bins))).alias("counts"))
        .select("*", posexplode("counts").alias("bin_index", "value_count"))
        .withColumns(
            {
                "bin_start": col("low") + col("bin_index") * value_range / bins,
                "bin_width": value_range / bins,
            }
        )
        .select(*keys, "bin_index", "bin_start", "bin_width", "value_count")
    )


def find_outliers(
    df: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str],
    iqr_multiplier: float = 1.5,
) -> DataFrame:
    """Return the values more than ``iqr_multiplier`` interquartile ranges outside their column's quartiles."""
    margin = iqr_multiplier * (col("q75") - col("q25"))
    fences = column_quantiles(df, columns).select(
        "column_name",
        (col("q25") - margin).alias("lower_fence"),
        (col("q75") + margin).alias("upper_fence"),
    )
    excess = greatest(
        col("lower_fence") - col("value"), col("value") - col("upper_fence")
    )
    values = join_group_summary(melt(df, columns, keys), fences, ["column_name"])
    return values.where(excess > FENCE_TOLERANCE).withColumnRenamed(
        "value", "feature_value"
    )


def estimate_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    percentiles: Sequence[int],
    by: Sequence[str] = (),
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate quantiles in one pass with mergeable sketches, with a relative rank error of at most 1/``accuracy``."""
    probabilities = [percentile / 100 for percentile in percentiles]
    aggregates = {
        column: {
            "value_count": count(column),
            "estimates": percentile_approx(column, probabilities, accuracy),
        }
        for column in columns
    }
    estimates = _aggregate_per_column(df, aggregates, by).select(
        "*", posexplode("estimates").alias("index", "estimate")
    )
    pct = lit(list(percentiles))[col("index")].alias("pct")
    return estimates.select("column_name", *by, pct, "value_count", "estimate")


def find_best_thresholds(
    df: DataFrame, columns: Sequence[str], label_column: str, tolerance: float = 1e-12
) -> DataFrame:
    """Find the split that minimizes Gini impurity for each column, evaluating all of its distinct values.

    Rows with a value of at most ``threshold`` go left. Impurities within ``tolerance`` are ties, broken by the
    smallest threshold. A constant column has no split.
    """
    grouped = melt(df, columns, [label_column]).groupBy(
        "column_name", col("value").alias("threshold")
    )
    counts = grouped.agg(count("*").alias("rows"), F.sum(label_column).alias("ones"))
    candidates = materialize(evaluate_thresholds(counts, ["column_name"]))
    candidates = with_group_stats(candidates, ["column_name"], least=F.min("impurity"))
    best_candidates = candidates.where(col("impurity") <= col("least") + tolerance)
    return first_per_key(
        best_candidates, ["column_name"], "threshold", ["threshold", *SPLIT_METRICS]
    )
