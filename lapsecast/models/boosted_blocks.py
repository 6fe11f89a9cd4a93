"""Histogram-based gradient boosting of shallow trees on large datasets stored as binned blocks.

The algorithm matches MLlib's ``GBTClassifier``: fit a regression tree to labels of -1 and 1, then fit each later tree
to the negative gradients of the log loss. MLlib keeps several objects per row and recreates them for every tree. Here
a row is just its bin codes and its margin, and each task aggregates many blocks, once per level of each tree.
On a few thousand rows Spark job overhead far exceeds the aggregation cost, so a single task can train the whole model.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsecast.models.bins import BinnedDataset, Bins
from lapsecast.models.branches import NODE_TABLE_SCHEMA
from lapsecast.models.grid import ModelSpec
from lapsecast.models.vectors import THRESHOLD_SAMPLE_ROWS, TrainingSet
from lapsecast.sources.workspace import checkpointed, temporary_tables

# Training sets with at most this many partitions use MLlib, which needs no Python workers.
FEW_PARTITIONS = 4
# Checkpoint interval for the margins, in trees. Between checkpoints, each pass reapplies the newer trees.
TREES_PER_STORE = 10
# Maximum number of histogram entries held by a task, or collected to the driver in one pass.
MAX_SUMS = 1_000_000

_MAX_DEPTH = 6
_BLOCKS_PER_TASK = 8, 64
_BLOCKS_SCHEMA = "codes binary, margins binary"
# Gradients are summed as integer multiples of this unit, so the result does not depend on summation order.
_FIXED_POINT_UNIT = 2.0**-28
_MIN_IMPURITY_DECREASE = 1e-9
# The root is node 1. Node n splits on the threshold of its bin code into 2n and 2n + 1; leaves have code 0.
_NODE_DTYPE = np.dtype(
    [("rows", "i8"), ("code", "i8"), ("step", "f8"), ("decrease", "f8")]
)


def should_boost_in_blocks(
    train: TrainingSet, spec: ModelSpec, in_large_grid: bool = False
) -> bool:
    """Return whether the spec boosts shallow trees on a large dataset with a supported learning rate.

    With ``in_large_grid``, where the number of Spark jobs dominates runtime, very small datasets also qualify.
    """
    if (
        spec.family != "boosting"
        or spec["learning_rate"] > 1
        or not train.has_both_classes
    ):
        return False
    histogram_size = (
        len(train.encoder.numbers) * spec["max_bins"] + len(train.encoder.vocabulary)
    ) * 2**spec.depth_limit
    is_worthwhile = train.partitions > FEW_PARTITIONS or (
        in_large_grid and _fits_one_task(train)
    )
    return (
        is_worthwhile and spec.depth_limit <= _MAX_DEPTH and histogram_size <= MAX_SUMS
    )


def boost_in_blocks(
    train: TrainingSet, binned: BinnedDataset, spec: ModelSpec
) -> DataFrame:
    """Fit all trees and return their node table. A node's ``rate`` is its contribution to the margin of its rows."""
    if _fits_one_task(train):
        return _boost_in_one_task(binned, spec)
    spark = train.rows.sparkSession
    bins = binned.bins
    trees = []
    num_checkpointed = 0
    max_tasks, min_tasks = (
        math.ceil(train.partitions / blocks_per_task)
        for blocks_per_task in _BLOCKS_PER_TASK
    )
    tasks = max(min_tasks, min(max_tasks, spark.sparkContext.defaultParallelism))
    with temporary_tables(spark):
        blocks = checkpointed(_to_column_major(binned).repartition(tasks))
        while len(trees) < spec.trees:
            if len(trees) - num_checkpointed == TREES_PER_STORE:
                blocks, num_checkpointed = checkpointed(
                    _update_margins(blocks, bins, trees[num_checkpointed:])
                ), len(trees)
            histogram_fn = partial(
                _aggregate_histograms, blocks, tasks, bins, trees[num_checkpointed:]
            )
            trees.append(
                _grow_tree(
                    histogram_fn, bins, binned.columns - 1, spec, is_first=not trees
                )
            )
    return spark.createDataFrame(
        _build_node_table(np.array(trees), bins), NODE_TABLE_SCHEMA
    )


def _fits_one_task(train: TrainingSet) -> bool:
    """Return whether the data is a single partition, small enough that MLlib would not sample it for thresholds."""
    return train.partitions == 1 and train.size <= THRESHOLD_SAMPLE_ROWS


def _boost_in_one_task(binned: BinnedDataset, spec: ModelSpec) -> DataFrame:
    bins = binned.bins
    codes_per_row = binned.columns - 1

    def fit_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks, trees = list(_read(batches, bins, [])), []
        while len(trees) < spec.trees:
            trees.append(
                tree := _grow_tree(
                    partial(_compute_histograms, blocks, bins),
                    bins,
                    codes_per_row,
                    spec,
                    is_first=not trees,
                )
            )
            for codes, margins in blocks:
                margins += tree["step"].take(_find_leaf_nodes(tree, codes, bins))
        yield from _build_node_table(np.array(trees), bins).to_batches()

    return _to_column_major(binned).coalesce(1).mapInArrow(fit_trees, NODE_TABLE_SCHEMA)


def _grow_tree(
    histogram_fn: Callable[[np.ndarray, bool], np.ndarray],
    bins: Bins,
    codes_per_row: int,
    spec: ModelSpec,
    is_first: bool,
) -> np.ndarray:
    """Grow a tree level by level. ``histogram_fn`` returns the histograms over all rows for the tree built so far."""
    tree = np.zeros(2 << spec.depth_limit, _NODE_DTYPE)
    rate = 1.0 if is_first else spec["learning_rate"]
    for depth in range(spec.depth_limit):
        histograms = histogram_fn(tree, is_first)
        for node in (level := range(1 << depth, 2 << depth)):
            _split_node(
                tree,
                node,
                histograms[:, node],
                bins,
                codes_per_row,
                spec["min_samples_leaf"],
                rate,
            )
        if not tree["code"][level].any():
            break
    return tree


def _to_column_major(binned: BinnedDataset) -> DataFrame:
    """Transpose each block so that a feature's bin codes are contiguous, and initialize the margins to 0."""
    dtype = binned.bins.dtype
    num_columns = binned.columns

    def transpose_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (block for batch in batches for block in batch.to_pylist()):
            coded = np.frombuffer(block["coded"], dtype).reshape(-1, block["columns"])
            codes = np.pad(coded, ((0, 0), (0, num_columns - block["columns"]))).T
            yield pa.record_batch(
                {
                    "codes": [codes.tobytes()],
                    "margins": [np.zeros(len(coded)).tobytes()],
                }
            )

    return binned.blocks.mapInArrow(transpose_blocks, _BLOCKS_SCHEMA)


def _read(
    batches: Iterator[pa.RecordBatch], bins: Bins, trees: Sequence[np.ndarray]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each block's bin codes and its margins after adding the predictions of ``trees``."""
    for codes, margins in (block for batch in batches for block in zip(*batch.columns)):
        margins = np.frombuffer(margins.as_buffer()).copy()
        codes = np.frombuffer(codes.as_buffer(), bins.dtype).reshape(-1, len(margins))
        for tree in trees:
            margins += tree["step"].take(_find_leaf_nodes(tree, codes, bins))
        yield codes, margins


def _find_leaf_nodes(tree: np.ndarray, codes: np.ndarray, bins: Bins) -> np.ndarray:
    """Return the ID of the leaf node that each row reaches."""
    node_ids = np.ones(codes.shape[1], np.uint8)
    for node in np.flatnonzero(tree["code"]).tolist():
        feature_idx = bins.positions[code := int(tree["code"][node])]
        goes_right = (
            codes[1 + feature_idx] >= code
            if feature_idx < bins.numbers
            else (codes[1 + bins.numbers :] == code).any(0)
        )
        node_ids += (node_ids == node).view(np.uint8) * (
            goes_right.view(np.uint8) + node
        )
    return node_ids


def _update_margins(
    blocks: DataFrame, bins: Bins, trees: Sequence[np.ndarray]
) -> DataFrame:
    def apply_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for codes, margins in _read(batches, bins, trees):
            yield pa.record_batch(
                {"codes": [codes.tobytes()], "margins": [margins.tobytes()]}
            )

    return blocks.mapInArrow(apply_trees, _BLOCKS_SCHEMA)


def _compute_histograms(
    blocks: Iterable[tuple[np.ndarray, np.ndarray]],
    bins: Bins,
    tree: np.ndarray,
    is_first: bool,
) -> np.ndarray:
    """Compute row counts and negative gradient sums for the given blocks, by tree node and bin code."""
    shape = 2, len(tree) // 2, len(bins.positions)
    counts, gradient_sums = histograms = np.zeros(
        (2, size := shape[1] * shape[2]), np.int64
    )
    for codes, margins in blocks:
        signed_labels = 2.0 * codes[0] - 1
        gradients = (
            signed_labels
            if is_first
            else 4
            * signed_labels
            / (1 + np.exp(np.minimum(2 * signed_labels * margins, 700)))
        )
        gradients, offsets = (
            np.rint(gradients / _FIXED_POINT_UNIT),
            _find_leaf_nodes(tree, codes, bins).astype(np.int64) * shape[2],
        )
        for keys in (offsets + column for column in codes[1:]):
            counts += np.bincount(keys, minlength=size)
            gradient_sums += np.bincount(keys, gradients, size).astype(np.int64)
    return histograms.reshape(shape)


def _aggregate_histograms(
    blocks: DataFrame,
    tasks: int,
    bins: Bins,
    newer: Sequence[np.ndarray],
    tree: np.ndarray,
    is_first: bool,
) -> np.ndarray:
    """Aggregate :func:`_compute_histograms` over all rows in one pass, after applying the ``newer`` trees."""
    shape = 2, len(tree) // 2, len(bins.positions)
    size = shape[1] * shape[2]

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts, gradient_sums = _compute_histograms(
            _read(batches, bins, newer), bins, tree, is_first
        ).reshape(2, size)
        yield pa.record_batch(
            {
                "key": (keys := np.flatnonzero(counts)),
                "rows": counts[keys],
                "total": gradient_sums[keys],
            }
        )

    partials_df = blocks.mapInArrow(
        aggregate_partition, "key bigint, rows bigint, total bigint"
    )
    if tasks * size > MAX_SUMS:
        partials_df = partials_df.groupBy("key").agg(F.sum("rows"), F.sum("total"))
    keys, *value_columns = (
        column.to_numpy() for column in partials_df.toArrow().columns
    )
    for histogram, values in zip(
        histograms := np.zeros((2, size), np.int64), value_columns
    ):
        np.add.at(histogram, keys, values)
    return histograms.reshape(shape)


def _split_node(
    tree: np.ndarray,
    node: int,
    sums: np.ndarray,
    bins: Bins,
    codes_per_row: int,
    least: int,
    rate: float,
) -> None:
    """Apply the split that most reduces the node's squared error, if any, with at least ``least`` rows per child."""
    count, gradient_sum = (
        sum(histogram.tolist()) // codes_per_row for histogram in sums
    )
    if not count:
        return
    tree[node] = count, 0, rate * _FIXED_POINT_UNIT * gradient_sum / count, 0
    # A split on a bin code sends right the rows with that code or a higher code of the same feature.
    cumulative = np.pad(sums.cumsum(axis=1), ((0, 0), (1, 0)))
    right_stats = (
        cumulative[:, np.searchsorted(bins.positions, bins.positions, "right")]
        - cumulative[:, :-1]
    )
    codes = np.flatnonzero(
        (bins.positions >= 0)
        & (right_stats[0] >= least)
        & (count - right_stats[0] >= least)
    )
    right_count, right_sum = right_stats[:, codes]
    left_mean = _FIXED_POINT_UNIT * (gradient_sum - right_sum) / (count - right_count)
    right_mean = _FIXED_POINT_UNIT * right_sum / right_count
    gains = right_count / count * (count - right_count) * (right_mean - left_mean) ** 2
    if len(codes) and gains[best := gains.argmax()] > _MIN_IMPURITY_DECREASE:
        tree["code"][node], tree["decrease"][node] = codes[best], gains[best]
        tree[2 * node] = count - right_count[best], 0, rate * left_mean[best], 0
        tree[2 * node + 1] = right_count[best], 0, rate * right_mean[best], 0


def _build_node_table(trees: np.ndarray, bins: Bins) -> pa.Table:
    tree_ids, node_ids = (indices.copy() for indices in np.nonzero(trees["rows"]))
    nodes = trees[tree_ids, node_ids]
    return pa.table(
        {
            "tree": tree_ids.astype(np.int32),
            "node": node_ids,
            "rate": nodes["step"].copy(),
            "position": bins.positions[nodes["code"]].astype(np.int32),
            "threshold": bins.thresholds[nodes["code"]],
            "low": np.where(nodes["code"], 2 * node_ids, -1),
            "high": np.where(nodes["code"], 2 * node_ids + 1, -1),
            "decrease": nodes["decrease"].copy(),
        }
    )
