"""Count-based profiling for columns of any type: missing values, frequencies and distinct counts."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    posexplode,
    substring,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import DoubleType, FloatType, StringType, StructField

from lapsecast.functions.dates import parse_date
from lapsecast.functions.numbers import percent
from lapsecast.operators.ranking import with_rank

# 2**14 registers estimate a distinct count with a standard error of about 0.8 percent.
HLL_BITS = 14

_FINE = "."
_NULL = "n"
_EMPTY = "e"
_NO_DATE = "d"


def profile_nulls(
    df: DataFrame, key: str, date_string_columns: Collection[str] = ()
) -> DataFrame:
    """Count the null or NaN values, empty strings and unparseable date strings in each column.

    Rows with the same ``key`` are assumed to be duplicates. Each row is encoded as one status character
    per column before deduplication, so the values themselves are never shuffled.
    """

    def encode_status(field: StructField) -> Column:
        value = col(field.name)
        status = when(value.isNull(), _NULL)
        if isinstance(field.dataType, (DoubleType, FloatType)):
            status = status.when(value.isNaN(), _NULL)
        if isinstance(field.dataType, StringType):
            status = status.when(value == "", _EMPTY)
        if field.name in date_string_columns:
            status = status.when(parse_date(value).isNull(), _NO_DATE)
        return status.otherwise(_FINE)

    def count_with_status(*statuses: str) -> Column:
        has_status = substring("pattern", col("position") + 1, 1).isin(*statuses)
        return F.sum(when(has_status, col("count")).otherwise(0))

    patterns_df = df.select(
        key, concat(*map(encode_status, df.schema)).alias("pattern")
    ).distinct()
    # A zero-count placeholder row ensures every column is reported even when the input is empty.
    placeholder_df = df.sparkSession.sql("SELECT '' AS pattern, 0L AS count")
    return (
        patterns_df.groupBy("pattern")
        .count()
        .union(placeholder_df)
        .select("*", posexplode(lit(df.columns)).alias("position", "column_name"))
        .groupBy("column_name")
        .agg(
            F.sum("count").alias("records"),
            count_with_status(_NULL).alias("null_count"),
            try_divide(count_with_status(_NULL), F.sum("count")).alias("null_share"),
            count_with_status(_EMPTY).alias("empty_count"),
            when(
                col("column_name").isin(list(date_string_columns)),
                count_with_status(_EMPTY, _NO_DATE),
            ).alias("bad_dates"),
        )
    )


def frequencies(
    df: DataFrame, column: str, count_col: str, rank_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return each non-null value's count, ``pct`` of its group, and rank by descending count, then by value."""
    counts_df = (
        df.dropna(subset=column).groupBy(*by, column).agg(count("*").alias(count_col))
    )
    ranked_df = with_rank(
        counts_df, by, [desc(count_col), column], rank_col, totals={"_all": count_col}
    )
    return ranked_df.select(
        *by, column, count_col, percent(count_col, "_all").alias("pct"), rank_col
    )


def estimate_distinct(
    df: DataFrame,
    breakdowns: Sequence[str],
    columns_by_metric: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Estimate distinct column combinations with HyperLogLog, overall and per non-null value of each breakdown."""
    hashed_df = df.select(
        lit("all").alias("all"),
        *(col(column).cast("string") for column in breakdowns),
        *(
            xxhash64(*columns).alias(name)
            for name, columns in columns_by_metric.items()
        ),
    )
    unpivoted_df = hashed_df.unpivot(
        list(columns_by_metric), ["all", *breakdowns], "breakdown", "group_value"
    )
    estimates = (
        hll_sketch_estimate(hll_sketch_agg(name, HLL_BITS)).alias(name)
        for name in columns_by_metric
    )
    return (
        unpivoted_df.dropna(subset="group_value")
        .groupBy("breakdown", "group_value")
        .agg(*estimates)
    )
