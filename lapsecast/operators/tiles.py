"""Spatial partitioning for radius searches with bounded task sizes.

Space is partitioned into cubic tiles, and each source is replicated to the neighboring tiles within the radius.
Skewed tiles are split further into spatially compact chunks. Chunk pairs entirely outside the radius are pruned,
pairs entirely inside it are computed from their aggregates, and only the rest are compared point by point.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    floor,
    greatest,
    lit,
    sequence,
    struct,
)

from lapsecast.functions.geo import COORDINATE_COLUMNS, cartesian_position_km
from lapsecast.functions.numbers import row_sum, integer_divide
from lapsecast.operators.cogroups import ChunkFunction, cogroup, find_oversized_groups
from lapsecast.operators.joins import lookup_join, union_by_name, join_group_summary
from lapsecast.operators.ranking import with_rank
from lapsecast.session import run_in_parallel, get_shuffle_partitions
from lapsecast.sources.workspace import materialize

AXES = ("_x", "_y", "_z")

_TILE_KEY = ("_tile_x", "_tile_y", "_tile_z")
_QUERY_CHUNK = "_query_chunk"
_SOURCE_CHUNK = "_source_chunk"
_Z_ORDER_BITS = 20


@dataclass(frozen=True)
class SkewedTiles:
    """The rows of skewed tiles, their chunk key columns, and the chunk pairs entirely within the search radius."""

    queries: DataFrame
    sources: DataFrame
    query_chunk: list[str]
    source_chunk: list[str]
    covered: DataFrame


@dataclass(frozen=True)
class TilingConfig:
    """The minimum tile edge length and the maximum query or source rows that a task processes at a time."""

    tile_km: float = 16.0
    chunk_rows: int = 50_000

    def compare(
        self,
        queries: DataFrame,
        sources: DataFrame,
        by: Sequence[str],
        reach: float,
        func: ChunkFunction,
        schema: str,
    ) -> tuple[DataFrame, SkewedTiles | None]:
        """Apply ``func`` to queries and their nearby sources, both with Cartesian coordinates in :data:`AXES`.

        Each pair within Euclidean distance ``reach`` appears in either one call or one chunk pair of
        ``SkewedTiles.covered``. If no tiles are skewed, each query appears in exactly one call.
        """
        tile_size = max(self.tile_km, 4 * reach)
        tile_key = [*by, *_TILE_KEY]
        queries, sources = _replicate_to_tiles(
            queries, tile_size, reach=0
        ), _replicate_to_tiles(sources, tile_size, reach)
        skewed_keys = find_oversized_groups(
            queries, sources, tile_key, (self.chunk_rows, self.chunk_rows)
        ).select(*tile_key)
        if skewed_keys.isEmpty():
            return cogroup(queries, sources, tile_key, func, schema), None

        def assign_chunks(rows: DataFrame, chunk_col: str) -> DataFrame:
            skewed_rows = lookup_join(
                rows, skewed_keys, tile_key, "semi", null_safe=True
            )
            ranked = with_rank(
                _with_z_order(skewed_rows, tile_size), tile_key, ["_curve"]
            )
            return ranked.select(
                *rows.columns,
                integer_divide(col("rank") - 1, self.chunk_rows).alias(chunk_col),
            )

        jobs = [
            lambda: assign_chunks(queries, _QUERY_CHUNK),
            lambda: assign_chunks(sources, _SOURCE_CHUNK),
        ]
        skewed_queries, skewed_sources = run_in_parallel(queries.sparkSession, jobs)
        pairs = materialize(
            _find_chunk_pairs(skewed_queries, skewed_sources, tile_key, reach)
        )
        boundary_pairs, covered = (
            pairs.where(col("is_covered") == value).drop("is_covered")
            for value in (False, True)
        )

        def build_input(
            rows: DataFrame, chunks: DataFrame, chunk_col: str
        ) -> DataFrame:
            non_skewed_rows = lookup_join(
                rows, skewed_keys, tile_key, "anti", null_safe=True
            )
            return union_by_name(
                [
                    lookup_join(
                        chunks,
                        boundary_pairs,
                        [*tile_key, chunk_col],
                        "inner",
                        null_safe=True,
                    ),
                    non_skewed_rows,
                ]
            )

        inputs = build_input(queries, skewed_queries, _QUERY_CHUNK), build_input(
            sources, skewed_sources, _SOURCE_CHUNK
        )
        skewed_tiles = SkewedTiles(
            skewed_queries,
            skewed_sources,
            [*tile_key, _QUERY_CHUNK],
            [*tile_key, _SOURCE_CHUNK],
            covered,
        )
        return (
            cogroup(*inputs, [*tile_key, _QUERY_CHUNK, _SOURCE_CHUNK], func, schema),
            skewed_tiles,
        )


def _replicate_to_tiles(rows: DataFrame, tile_size: float, reach: float) -> DataFrame:
    """Replicate each row to every tile within ``reach`` along each axis."""
    rows = rows.withColumns(dict(zip(AXES, cartesian_position_km()))).drop(
        *COORDINATE_COLUMNS
    )
    for tile_col, axis in zip(_TILE_KEY, AXES):
        first_tile, last_tile = (
            floor((col(axis) + offset) / tile_size) for offset in (-reach, reach)
        )
        rows = rows.withColumn(
            tile_col, explode(sequence(first_tile, last_tile)) if reach else first_tile
        )
    return rows


def _with_z_order(rows: DataFrame, tile_size: float) -> DataFrame:
    """Add ``_curve``, the Z-order index within the tile and its margin. Sorting by it preserves spatial locality."""
    grid_coords = {
        f"{axis}_step": floor(
            (col(axis) / tile_size - col(tile_col) + 0.5) * 2 ** (_Z_ORDER_BITS - 1)
        )
        for tile_col, axis in zip(_TILE_KEY, AXES)
    }
    bit_exprs = (
        f"shiftleft({coord_col} & {1 << bit}, {2 * bit + axis_index})"
        for axis_index, coord_col in enumerate(grid_coords)
        for bit in range(_Z_ORDER_BITS)
    )
    return (
        rows.withColumns(grid_coords)
        .withColumn("_curve", expr(" | ".join(bit_exprs)))
        .drop(*grid_coords)
    )


def _find_chunk_pairs(
    queries: DataFrame, sources: DataFrame, tile_key: list[str], reach: float
) -> DataFrame:
    """Find each tile's chunk pairs whose bounding boxes are within ``reach``, joining only one row per chunk."""

    def compute_bounding_boxes(
        rows: DataFrame, chunk_col: str, output_col: str
    ) -> DataFrame:
        extents = (
            struct(F.min(axis).alias("low"), F.max(axis).alias("high")).alias(axis)
            for axis in AXES
        )
        return rows.groupBy(*tile_key, chunk_col).agg(
            struct(*extents).alias(output_col)
        )

    def is_within_radius(axis_distances: list[Column]) -> Column:
        return row_sum(distance * distance for distance in axis_distances) <= reach**2

    extents = [(col("here")[axis], col("there")[axis]) for axis in AXES]
    min_distances = [
        greatest(a.low - b.high, b.low - a.high, lit(0.0)) for a, b in extents
    ]
    max_distances = [greatest(a.high - b.low, b.high - a.low) for a, b in extents]
    query_boxes = compute_bounding_boxes(queries, _QUERY_CHUNK, "here").repartition(
        get_shuffle_partitions(queries.sparkSession)
    )
    pairs = join_group_summary(
        query_boxes, compute_bounding_boxes(sources, _SOURCE_CHUNK, "there"), tile_key
    ).where(is_within_radius(min_distances))
    return pairs.select(
        *tile_key,
        _QUERY_CHUNK,
        _SOURCE_CHUNK,
        is_within_radius(max_distances).alias("is_covered"),
    )
