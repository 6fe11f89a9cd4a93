"""Skew-resistant many-to-one joins and group statistics."""

import math
import zlib
from collections.abc import Iterable, Sequence
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    assert_true,
    call_function,
    col,
    concat,
    explode,
    first,
    lag,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from lapsecast.functions.numbers import all_of
from lapsecast.sources.workspace import fits_broadcast, with_size_stats

# A hot key gets one salt value for every 1/SALT_BUCKETS of the total rows that it holds.
SALT_BUCKETS = 1024
# Keys with at most this many rows are not worth salting.
SMALL_TABLE_ROWS = 1_000


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    null_safe: bool = False,
) -> DataFrame:
    """Join ``lookup_df`` to ``rows`` on ``keys``.

    Adaptive query execution broadcasts the lookup table if it turns out to be small, and otherwise splits
    skewed partitions across tasks. Splitting requires both sides to come directly from a shuffle, which is
    not the case for a table just aggregated on the same keys. A redundant join key forces a separate shuffle
    on each side and prevents downstream steps from relying on the join's partitioning.
    """
    right_keys = {key: f"_their_{key}" for key in keys}
    conditions = [
        col(a).eqNullSafe(col(b)) if null_safe else col(a) == col(b)
        for a, b in right_keys.items()
    ]
    first_key = keys[0]
    seed = lit(zlib.crc32(" ".join(lookup_df.columns).encode()))
    redundant_condition = F.hash(seed, first_key) == F.hash(
        seed, col(right_keys[first_key]).try_cast(rows.schema[first_key].dataType)
    )
    return rows.join(
        lookup_df.withColumnsRenamed(right_keys),
        [*conditions, redundant_condition],
        how,
    ).drop(*right_keys.values())


def salted_lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
    like: DataFrame | None = None,
) -> DataFrame:
    """Run :func:`lookup_join` with salting for skewed keys, such as a chain's account number.

    Unless the lookup table is small enough to broadcast, a bounded-size sketch finds the hot keys. Each gets salt
    values in proportion to its row count: its rows are salted by a hash of ``spread_by``, and its lookup rows are
    replicated per salt. Pass ``like``, a DataFrame with the same key distribution, to build the sketch from it
    when it is cheaper to scan than ``rows``.
    """
    if fits_broadcast(lookup_df):
        return lookup_join(rows, lookup_df, keys, how)
    key_hash = xxhash64(*(col(key).try_cast(rows.schema[key].dataType) for key in keys))
    num_salts = _salt_counts_by_frequency(rows if like is None else like, key_hash)
    salted_df = rows.withColumn("_salt", pmod(F.hash(*spread_by), num_salts))
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return lookup_join(salted_df, replicated_df, [*keys, "_salt"], how).drop("_salt")


def deduplicated_lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    dedup_keys: Sequence[str] | None = None,
    how: str = "left",
    like: DataFrame | None = None,
) -> DataFrame:
    """Deduplicate ``rows`` and join as in :func:`salted_lookup_join`, sharing one shuffle. The join is null-safe.

    Duplicates are equal in all columns, so they get the same salt. If given, ``dedup_keys`` must determine the
    whole row. Rows with the same join keys are adjacent in the output, so files and later shuffles compress well.
    """
    dedup_keys, cast_keys = dedup_keys or rows.columns, [
        col(key).try_cast(rows.schema[key].dataType) for key in keys
    ]
    key_hash = xxhash64(*cast_keys)
    key_struct = struct(*(value.alias(name) for name, value in zip(keys, cast_keys)))
    num_salts = _salt_counts_by_frequency(rows if like is None else like, key_hash)
    salted_df = rows.withColumn(
        "_slot", F.hash(key_hash, pmod(F.hash(*dedup_keys), num_salts).cast("bigint"))
    )
    # The sort required by the join also makes duplicates adjacent, which avoids aggregating every column.
    dedup_window = Window.partitionBy("_slot").orderBy(*dedup_keys)
    is_duplicate = all_of(
        lag(column).over(dedup_window).eqNullSafe(col(column))
        for column in ("_slot", *dedup_keys)
    )
    deduplicated_df = salted_df.withColumn("_is_copy", is_duplicate).where(
        ~col("_is_copy")
    )
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    ).select(
        F.hash(key_hash, col("_salt").cast("bigint")).alias("_their_slot"),
        key_struct.alias("_their_key"),
        *(column for column in lookup_df.columns if column not in keys),
    )
    # Compare the keys with >= and <=, because an equality condition would trigger another shuffle.
    join_condition = (
        (col("_slot") == col("_their_slot"))
        & (key_struct >= col("_their_key"))
        & (key_struct <= col("_their_key"))
    )
    return deduplicated_df.join(replicated_df, join_condition, how).drop(
        "_slot", "_is_copy", "_their_slot", "_their_key"
    )


def _salt_counts_by_frequency(rows: DataFrame, key_hash: Column) -> Column:
    """Return an expression for the number of salt values per key, based on its estimated frequency.

    Sketch counts depend on row order, so they are collected once and reused on both sides of the join.
    """
    sketch = call_function(
        "approx_top_k", key_hash, lit(SALT_BUCKETS), lit(4 * SALT_BUCKETS)
    )
    total_rows, top_keys = rows.agg(F.count("*"), sketch).first()
    hot_keys = [
        (key, count)
        for key, count in top_keys
        if count > max(total_rows / SALT_BUCKETS, SMALL_TABLE_ROWS)
    ]
    salt_counts = {
        key: math.ceil(SALT_BUCKETS * count / total_rows) for key, count in hot_keys
    }
    keys, counts = (
        lit(np.fromiter(values, np.int64))
        for values in (salt_counts, salt_counts.values())
    )
    return when(
        key_hash.isin(*salt_counts),
        counts[array_position(keys, key_hash).cast("int") - 1],
    ).otherwise(1)


def require_unique(df: DataFrame, keys: Sequence[str], table_name: str) -> DataFrame:
    """Return ``df`` with a lazy uniqueness check that fails the consuming job on a duplicate key."""
    first_values = (
        first(column).alias(column) for column in df.columns if column not in keys
    )
    message = concat(
        lit(f"{table_name} has more than one row for "), to_json(struct(*keys))
    )
    counts_df = df.groupBy(*keys).agg(F.count("*").alias("_copies"), *first_values)
    return counts_df.where(assert_true(col("_copies") == 1, message).isNull()).drop(
        "_copies"
    )


def attach(
    rows: DataFrame, source_df: DataFrame, keys: Sequence[str], source_name: str
) -> DataFrame:
    """Left-join a source that must have one row per key, preserving the row count."""
    return lookup_join(rows, require_unique(source_df, keys, source_name), keys)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: str, columns: Iterable[str]
) -> DataFrame:
    """Return ``columns`` from the row with the lowest ``order`` per key. ``order`` must uniquely identify a row."""
    return rows.groupBy(*keys).agg(
        *(min_by(column, order).alias(column) for column in columns)
    )


def with_scalars(rows: DataFrame, scalars_df: DataFrame) -> DataFrame:
    """Add the columns of a single-row DataFrame to every row, using a scalar subquery."""
    subquery = scalars_df.select(struct(*scalars_df.columns)).scalar()
    return (
        rows.withColumn("_scalars", subquery).select("*", "_scalars.*").drop("_scalars")
    )


def join_group_summary(
    rows: DataFrame, summary_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Join each row to its group's row in ``summary_df``. Intended for a small number of large groups."""
    return (
        lookup_join(rows, with_size_stats(summary_df), by, null_safe=True)
        if by
        else with_scalars(rows, summary_df)
    )


def with_group_stats(
    rows: DataFrame, by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add per-group aggregates to each row, or global aggregates if ``by`` is empty.

    Unlike a window function, this aggregates before the shuffle and never moves a whole group into one task.
    """
    stats_df = rows.groupBy(*by).agg(
        *(value.alias(name) for name, value in aggregates.items())
    )
    return join_group_summary(rows, stats_df, by)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
