"""Cogrouped Arrow functions, with chunking to bound the input size for skewed keys."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lapsecast.operators.joins import union_by_name, join_group_summary
from lapsecast.session import get_shuffle_partitions
from lapsecast.sources.workspace import materialize

ChunkFunction = Callable[[pa.Table, pa.Table], pa.Table]

_CHUNK_COLUMNS = ("_left_chunk", "_right_chunk")
# Above this replication factor, repartition a side first so the explode is not concentrated in a few tasks.
_MAX_LOCAL_REPLICAS = 16


def cogroup(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    func: ChunkFunction,
    schema: str,
) -> DataFrame:
    """Apply ``func`` to the left and right rows of each key. Each group must fit in memory."""
    spark = left.sparkSession
    # These calls are compute-heavy for their input size, so set a high partition count that AQE won't coalesce.
    num_partitions = max(
        get_shuffle_partitions(spark), 2 * spark.sparkContext.defaultParallelism
    )

    def group_by_keys(df: DataFrame) -> GroupedData:
        # Re-alias the columns to avoid ambiguous references when both sides derive from the same DataFrame.
        return (
            df.select(*(col(name).alias(name) for name in df.columns))
            .repartition(num_partitions, *keys)
            .groupBy(*keys)
        )

    return (
        group_by_keys(left)
        .cogroup(group_by_keys(right))
        .applyInArrow(
            lambda left_table, right_table: func(left_table, right_table), schema
        )
    )


def find_oversized_groups(
    left: DataFrame, right: DataFrame, keys: Sequence[str], chunk_rows: tuple[int, int]
) -> DataFrame:
    """Return the keys where either side exceeds its ``chunk_rows`` limit, with the chunk count for each side."""
    tagged_df = union_by_name(
        df.select(*keys, lit(chunk_col).alias("_side"))
        for df, chunk_col in zip((left, right), _CHUNK_COLUMNS)
    )
    chunk_counts = (
        ceil(count_if(col("_side") == name) / max_rows).alias(name)
        for name, max_rows in zip(_CHUNK_COLUMNS, chunk_rows)
    )
    return materialize(
        tagged_df.groupBy(*keys).agg(*chunk_counts).where(greatest(*_CHUNK_COLUMNS) > 1)
    )


def cogroup_in_chunks(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    func: ChunkFunction,
    schema: str,
    chunk_rows: tuple[int, int],
) -> DataFrame:
    """Apply ``func`` in chunks, covering each pair of left and right rows with the same key exactly once.

    A side of a group that exceeds its ``chunk_rows`` is split into chunks of about that size by hashing
    the whole row, so rows should be distinct. ``func`` is called once per pair of left and right chunks,
    and the caller combines the partial results. Either table passed to ``func`` may be empty.
    Both inputs are scanned twice, once to find the oversized groups. With no keys, all rows form one group.
    """
    oversized_df = find_oversized_groups(left, right, keys, chunk_rows)
    max_chunks = dict(
        zip(_CHUNK_COLUMNS, oversized_df.agg(*map(F.max, _CHUNK_COLUMNS)).first())
    )
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply_and_cast(left_table: pa.Table, right_table: pa.Table) -> pa.Table:
        # A pass-through list column may have non-nullable elements, which Spark treats as a type mismatch.
        return (
            func(left_table, right_table).select(arrow_schema.names).cast(arrow_schema)
        )

    def chunk_and_replicate(
        df: DataFrame, chunk_col: str, other_chunk_col: str
    ) -> DataFrame:
        if (max_chunks[other_chunk_col] or 1) > _MAX_LOCAL_REPLICAS:
            df = df.repartition(get_shuffle_partitions(df.sparkSession))
        return join_group_summary(df, oversized_df, keys).select(
            *df.columns,
            pmod(xxhash64(*df.columns), greatest(chunk_col, lit(1))).alias(chunk_col),
            explode(sequence(lit(0), greatest(other_chunk_col, lit(1)) - 1)).alias(
                other_chunk_col
            ),
        )

    return cogroup(
        chunk_and_replicate(left, *_CHUNK_COLUMNS),
        chunk_and_replicate(right, *reversed(_CHUNK_COLUMNS)),
        [*keys, *_CHUNK_COLUMNS],
        apply_and_cast,
        schema,
    )


def to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert an Arrow column of equal-length ``array<double>`` values to a matrix with one row per value."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), width)


def to_list_array(
    row_indices: np.ndarray, values: pa.Array, num_rows: int
) -> pa.ListArray:
    """Group ``values`` into ``num_rows`` lists by ``row_indices``, which must be sorted in ascending order."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(num_rows + 1)).astype(np.int32), values
    )
