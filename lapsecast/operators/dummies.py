"""One-hot encoding with a fixed vocabulary fitted on the training set.

The vocabulary is a DataFrame applied through joins, so it scales to any cardinality. The encoding is sparse:
a row stores only its active indicators, by name (``city=X``) or by position, which avoids wide query plans.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    concat,
    count,
    lit,
    sort_array,
    when,
)
from pyspark.sql.types import NumericType

from lapsecast.functions.arrays import conditional_array
from lapsecast.operators.joins import salted_lookup_join
from lapsecast.operators.ranking import with_rank


def dummy_names(columns: Sequence[str]) -> Column:
    """Return an array of a row's indicator names (``<column>=<value>``), skipping null values."""
    return conditional_array(
        (col(column).isNotNull(), concat(lit(f"{column}="), col(column).cast("string")))
        for column in columns
    )


def learn_vocabulary(
    train_df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per ``column_name`` and distinct non-null value, cast to string as ``category``."""
    string_cols = [col(column).cast("string").alias(column) for column in columns]
    return (
        train_df.unpivot(list(by), string_cols, "column_name", "category")
        .dropna(subset="category")
        .distinct()
    )


def index_vocabulary(train_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Build the vocabulary with a zero-based ``position``, ordered by column, then numerically or by code point."""
    numeric_cols = [
        column
        for column in columns
        if isinstance(train_df.schema[column].dataType, NumericType)
    ]
    sort_keys = [
        array_position(lit(list(columns)), col("column_name")),
        when(col("column_name").isin(numeric_cols), col("category").try_cast("double")),
        "category",
    ]
    ranked_df = with_rank(learn_vocabulary(train_df, columns), [], sort_keys)
    return ranked_df.select(
        "column_name", "category", (col("rank") - 1).cast("int").alias("position")
    )


def _entries(
    df: DataFrame, vocabulary: DataFrame, column: str, *extra_cols: Column | str
) -> DataFrame:
    category = col("category").try_cast(df.schema[column].dataType).alias(column)
    return vocabulary.where(col("column_name") == column).select(category, *extra_cols)


def nullify_unseen_categories(
    df: DataFrame,
    vocabulary: DataFrame,
    columns: Sequence[str],
    salt_columns: Sequence[str],
    by: Sequence[str] = (),
    like: DataFrame | None = None,
) -> DataFrame:
    """Set out-of-vocabulary values to null so that they produce no indicator.

    Categories may be heavily skewed; ``salt_columns`` and ``like`` are passed to :func:`salted_lookup_join`.
    """
    for column in columns:
        lookup_df = _entries(
            df, vocabulary, column, *by, lit(True).alias(f"_seen_{column}")
        )
        df = salted_lookup_join(df, lookup_df, [column, *by], salt_columns, like=like)
        df = df.withColumn(column, when(col(f"_seen_{column}"), col(column))).drop(
            f"_seen_{column}"
        )
    return df


def one_hot_encode(
    df: DataFrame, vocabulary: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add ``width``, the size of the indexed vocabulary, and ``hot``, the sorted positions of the row's values."""
    position_cols = [f"_position_{column}" for column in columns]
    input_df = df
    for column, position_col in zip(columns, position_cols):
        lookup_df = _entries(
            df, vocabulary, column, col("position").alias(position_col)
        )
        df = salted_lookup_join(
            df, lookup_df, [column], input_df.columns, like=input_df
        )
    vocabulary_size = vocabulary.agg(count("*").cast("int")).scalar()
    active_positions = sort_array(
        conditional_array((col(name).isNotNull(), col(name)) for name in position_cols)
    )
    return df.withColumns({"width": vocabulary_size, "hot": active_positions}).drop(
        *position_cols
    )


def indicator_column_names(vocabulary: DataFrame) -> list[str]:
    """Return the wide-format column names (``<column>_<value>``) of an indexed vocabulary, in position order.

    Spark column names are case-insensitive, so values are percent-encoded except for uppercase letters and digits;
    ``urllib.parse.unquote`` decodes them. The names become a schema that the driver must hold in memory
    and use for query planning, so prefer the ``hot`` positions for high-cardinality columns.
    """
    entries = vocabulary.select("position", "column_name", "category").collect()

    def percent_encode(value: str) -> str:
        return re.sub(
            "[^A-Z0-9]", lambda match: "%" + match[0].encode().hex("%").upper(), value
        )

    return [
        f"{column}_{percent_encode(category)}"
        for _, column, category in sorted(entries)
    ]


def expand_indicators(
    df: DataFrame, keys: Sequence[str], indicator_names: Sequence[str]
) -> DataFrame:
    """Select ``keys`` and expand ``hot`` into one 0/1 column per indicator, for tools that need a wide table."""
    return df.selectExpr(
        *keys,
        *(
            f"int(array_contains(hot, {position})) AS `{name}`"
            for position, name in enumerate(indicator_names)
        ),
    )
