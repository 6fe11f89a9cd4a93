"""Partition points into compact spatial blocks, with an index that is itself stored in DataFrames.

The index is hierarchical. At each level, every cell is split by a small k-d tree, which one task builds from a
sample of that cell. The tree is stored as one row with the exact bounding boxes of its leaves. Points are routed by
cogrouping them with their cell's row at each level. Neither the driver nor any task ever holds more than one cell's
tree, regardless of the number of points.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    desc,
    least,
    lit,
    posexplode,
    stddev_pop,
    struct,
    xxhash64,
)

from lapsecast.functions.numbers import stable_uniform
from lapsecast.operators.cogroups import ChunkFunction, to_matrix, cogroup_in_chunks
from lapsecast.operators.joins import with_group_stats
from lapsecast.operators.kdtree import MAX_AXES, KdTree, build_tree
from lapsecast.sources.workspace import materialize

# Approximate maximum number of children per cell at each level.
FANOUT = 1024

_SAMPLE_ROWS_PER_PART = 64
_VALUES_PER_TASK = 2**21
_TREE_SCHEMA = "_block bigint, left array<bigint>, split_axis array<bigint>, split_value array<double>"

SearchRadiusFunction = Callable[[pa.Table, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class BlockIndex:
    """Spatial index of ``width``-dimensional points split along ``axes``. Each level has one row per cell."""

    levels: Sequence[DataFrame]
    axes: np.ndarray
    width: int

    def with_home(self, rows: DataFrame) -> DataFrame:
        """Add each row's home ``_block``, the one whose cell contains its ``point``."""
        rows = _assign_root_block(rows)
        for cells in self.levels:
            rows = _descend_to_child_block(
                _route_rows(
                    rows,
                    cells,
                    partial(_route_to_home_leaf, self.axes, self.width),
                    self.width,
                )
            )
        return rows

    def with_blocks_in_reach(
        self, rows: DataFrame, reach: SearchRadiusFunction
    ) -> DataFrame:
        """Replicate each row to its home ``_block`` (``_is_home``) and every block whose bounding box is in range.

        ``reach`` maps rows and their squared distances to their cell's bounding box to squared search radii.
        """
        rows = _assign_root_block(rows).withColumn("_is_home", lit(True))
        for cells in self.levels:
            route = partial(_route_to_leaves_in_radius, self.axes, self.width, reach)
            rows = _descend_to_child_block(_route_rows(rows, cells, route, self.width))
        return rows


def partition_into_blocks(
    points: DataFrame, size: int, width: int, block_rows: int
) -> tuple[DataFrame, BlockIndex]:
    """Assign ``size`` (``neighbor_id``, ``point``) rows a ``_block`` of about ``block_rows`` and build the index."""
    axes = _select_split_axes(points, width)
    rows = _assign_root_block(points)
    levels = []
    coordinates = [col("point")[int(axis)] for axis in axes]
    for remaining_levels in range(
        max(1, math.ceil(math.log(size / block_rows, FANOUT))), 0, -1
    ):
        random_value = stable_uniform(["neighbor_id"], seed=remaining_levels)
        num_children = least(
            ceil(F.pow(col("_rows") / block_rows, 1 / remaining_levels)), lit(FANOUT)
        )
        is_sampled = (
            random_value < num_children * _SAMPLE_ROWS_PER_PART / col("_rows")
        ) | (random_value == col("_least"))
        sample = with_group_stats(
            rows, ["_block"], _rows=count("*"), _least=F.min(random_value)
        ).where(is_sampled)
        sample = sample.select(
            "_block", "neighbor_id", array(*coordinates).alias("point")
        )
        trees = materialize(
            sample.groupBy("_block").applyInArrow(_build_tree_from_sample, _TREE_SCHEMA)
        )

        routed = _route_rows(
            rows, trees, partial(_route_to_home_leaf, axes, width), width
        )
        bounds = array(*map(F.min, coordinates)).alias("low"), array(
            *map(F.max, coordinates)
        ).alias("high")
        boxes = routed.groupBy("_block", "_leaf").agg(*bounds)
        boxes = boxes.groupBy("_block").agg(
            collect_list(struct("_leaf", "low", "high")).alias("boxes")
        )
        levels.append(materialize(trees.join(boxes, "_block")))
        rows = _descend_to_child_block(routed)
    return rows, BlockIndex(levels, axes, width)


def _select_split_axes(points: DataFrame, width: int) -> np.ndarray:
    if width <= MAX_AXES:
        return np.arange(width)
    stddevs = (
        points.select(posexplode("point"))
        .groupBy("pos")
        .agg(stddev_pop("col").cast("float").alias("spread"))
    )
    return np.sort(
        [axis for axis, _ in stddevs.orderBy(desc("spread"), "pos").take(MAX_AXES)]
    )


def _assign_root_block(rows: DataFrame) -> DataFrame:
    return rows.withColumn("_block", lit(0).cast("bigint"))


def _route_rows(
    rows: DataFrame, cells: DataFrame, route: ChunkFunction, width: int
) -> DataFrame:
    """Cogroup rows with their cell's index row and apply ``route`` to assign a ``_leaf``."""
    columns = [*rows.columns, "_leaf"]
    schema = f"{rows.schema.toNullable().toDDL()}, _leaf bigint"

    def route_chunk(chunk: pa.Table, cell: pa.Table) -> pa.Table:
        return route(chunk, cell).select(columns)

    chunk_sizes = max(1, _VALUES_PER_TASK // width), 1
    return materialize(
        cogroup_in_chunks(rows, cells, ["_block"], route_chunk, schema, chunk_sizes)
    )


def _descend_to_child_block(routed: DataFrame) -> DataFrame:
    return routed.withColumn("_block", xxhash64("_block", "_leaf")).drop("_leaf")


def _build_tree_from_sample(sample: pa.Table) -> pa.Table:
    points = sample.sort_by("neighbor_id")["point"]
    tree, _ = build_tree(to_matrix(points, len(points[0])), _SAMPLE_ROWS_PER_PART)
    nodes = {
        "left": [tree.left],
        "split_axis": [tree.split_axis],
        "split_value": [tree.split_value],
    }
    return pa.table({"_block": sample["_block"][:1], **nodes})


def _deserialize_tree(cell: pa.Table, axes: np.ndarray) -> KdTree:
    """Rebuild a cell's k-d tree. An empty cell has no index row and is treated as a single leaf."""
    if not len(cell):
        return KdTree(axes, np.array([-1]), np.array([0]), np.array([0.0]))
    return KdTree(
        axes,
        *(
            cell[name][0].values.to_numpy()
            for name in ("left", "split_axis", "split_value")
        ),
    )


def _route_to_home_leaf(
    axes: np.ndarray, width: int, rows: pa.Table, cell: pa.Table
) -> pa.Table:
    return rows.append_column(
        "_leaf",
        pa.array(
            _deserialize_tree(cell, axes).leaf_of(to_matrix(rows["point"], width))
        ),
    )


def _route_to_leaves_in_radius(
    axes: np.ndarray,
    width: int,
    reach: SearchRadiusFunction,
    rows: pa.Table,
    cell: pa.Table,
) -> pa.Table:
    if not len(cell):
        return _route_to_home_leaf(axes, width, rows[:0], cell)
    leaves, *bounds = cell["boxes"][0].values.flatten()
    tree = _deserialize_tree(cell, axes).with_boxes(
        leaves.to_numpy(), *(to_matrix(bound, len(axes)) for bound in bounds)
    )
    points = to_matrix(rows["point"], width)
    is_home = rows["_is_home"].to_numpy()
    row_indices, nearby_leaves = tree.leaves_within(
        points, reach(rows, tree.squared_gaps(points))
    )
    home_leaves = np.where(is_home, tree.leaf_of(points), -1)
    is_other_leaf = nearby_leaves != home_leaves[row_indices]
    row_indices = np.r_[np.flatnonzero(is_home), row_indices[is_other_leaf]]
    leaves = np.r_[home_leaves[is_home], nearby_leaves[is_other_leaf]]
    routed = (
        rows.drop_columns("_is_home")
        .take(row_indices)
        .append_column("_leaf", pa.array(leaves))
    )
    return routed.append_column(
        "_is_home", pa.array(leaves == home_leaves[row_indices])
    )
