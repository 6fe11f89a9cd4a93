"""Exact ranks and running totals within groups that are too large for one task.

Rows are range-partitioned, so a large group spans many tasks. Each partition computes local results,
then adds an offset from the preceding partitions. The offsets table has one row per partition and group.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from lapsecast.functions import ColumnOrName
from lapsecast.operators.joins import join_group_summary
from lapsecast.sources.workspace import materialize

MAX_WINDOW_ROWS = 2_000_000

_PARTITION_ID = "_slice"
_GLOBAL_GROUP_KEY = "_whole_table"


def _repartition_by_range(
    rows: DataFrame, by: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    # Use the input partition ID as the last range key so that even duplicate rows spread across partitions.
    tagged = rows.withColumn("_origin", spark_partition_id())
    return tagged.repartitionByRange(*by, *order_by, "_origin").drop("_origin")


def _partition_total_windows(by: Sequence[str]):
    """Return two windows over a group's per-partition totals: preceding partitions and all partitions."""
    window = Window.partitionBy(_GLOBAL_GROUP_KEY, *by).orderBy(_PARTITION_ID)
    start = Window.unboundedPreceding
    end = Window.unboundedFollowing
    return window.rowsBetween(start, -1), window.rowsBetween(start, end)


def _materialize_with_partition_id(rows: DataFrame) -> DataFrame:
    return materialize(
        rows.withColumns(
            {_PARTITION_ID: spark_partition_id(), _GLOBAL_GROUP_KEY: lit(0)}
        )
    )


def with_rank(
    rows: DataFrame,
    by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    rank: str = "rank",
    totals: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add a 1-based row number within each group, and the group size as ``group_rows``.

    ``totals`` maps additional output names to columns that are summed over the whole group.
    Ties in ``order_by`` are broken arbitrarily.
    """
    totals = totals or {}
    ordered = _repartition_by_range(rows, by, order_by).sortWithinPartitions(
        *by, *order_by
    )
    partitioned = _materialize_with_partition_id(
        ordered.withColumn("_position", monotonically_increasing_id())
    )
    preceding_window, group_window = _partition_total_windows(by)
    offsets = (
        partitioned.groupBy(_GLOBAL_GROUP_KEY, _PARTITION_ID, *by)
        .agg(
            count("*").alias("_rows"),
            F.min("_position").alias("_first"),
            *(F.sum(column).alias(name) for name, column in totals.items()),
        )
        .select(
            _PARTITION_ID,
            *by,
            (
                coalesce(F.sum("_rows").over(preceding_window), lit(0))
                + 1
                - col("_first")
            ).alias("_shift"),
            F.sum("_rows").over(group_window).alias("group_rows"),
            *(F.sum(name).over(group_window).alias(name) for name in totals),
        )
    )
    joined = join_group_summary(partitioned, offsets, [_PARTITION_ID, *by])
    return joined.select(
        *rows.columns,
        (col("_position") + col("_shift")).alias(rank),
        "group_rows",
        *totals,
    )


def with_running_totals(
    rows: DataFrame,
    by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    columns: Sequence[str],
    max_group_rows: int | None = None,
) -> DataFrame:
    """Add the inclusive cumulative sum ``running_<column>`` and the group total ``total_<column>``.

    ``order_by`` must be unique within each group. ``max_group_rows`` is a known upper bound on group size;
    if that many rows fit in one task, plain window functions are used.
    """
    if by and max_group_rows is not None and max_group_rows <= MAX_WINDOW_ROWS:
        window = Window.partitionBy(*by)
        frames = {
            "running": window.orderBy(*order_by).rowsBetween(
                Window.unboundedPreceding, 0
            ),
            "total": window,
        }
        sums = {
            f"{prefix}_{name}": F.sum(name).over(frame)
            for prefix, frame in frames.items()
            for name in columns
        }
        return rows.withColumns(sums)
    partitioned = _materialize_with_partition_id(
        rows.repartitionByRange(*by, *order_by)
    )
    preceding_window, group_window = _partition_total_windows(by)
    offsets = (
        partitioned.groupBy(_GLOBAL_GROUP_KEY, _PARTITION_ID, *by)
        .agg(*(F.sum(column).alias(column) for column in columns))
        .select(
            _PARTITION_ID,
            *by,
            *(
                coalesce(F.sum(column).over(preceding_window), lit(0)).alias(
                    f"_before_{column}"
                )
                for column in columns
            ),
            *(
                F.sum(column).over(group_window).alias(f"total_{column}")
                for column in columns
            ),
        )
    )
    running_window = (
        Window.partitionBy(_PARTITION_ID, *by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return join_group_summary(partitioned, offsets, [_PARTITION_ID, *by]).select(
        *rows.columns,
        *(
            (col(f"_before_{column}") + F.sum(column).over(running_window)).alias(
                f"running_{column}"
            )
            for column in columns
        ),
        *(f"total_{column}" for column in columns),
    )


def top_n_per_group(
    rows: DataFrame,
    by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    limit: int,
    rank: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group with a 1-based rank.

    For small limits, Spark's window group limit optimization truncates each group per task before the shuffle.
    """
    if by and limit <= int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked = rows.withColumn(
            rank, row_number().over(Window.partitionBy(*by).orderBy(*order_by))
        )
    else:
        ranked = with_rank(rows, by, order_by, rank).drop("group_rows")
    return ranked.where(col(rank) <= limit).withColumn(rank, col(rank).cast("int"))
