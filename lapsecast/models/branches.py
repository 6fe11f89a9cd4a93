"""Train deep trees on large datasets: the top levels from global counts, then each subtree (branch) locally.

In MLlib every task counts and shuffles the bins of every open node. Both the node count of a fully grown tree and the
task count scale with the rows, which makes that work quadratic. Here only nodes too large for one task are split that
way. Below them the rows are shuffled once, partitioned by subtree, and each task grows and writes its subtrees.
Splits are computed from integer counts, so a tree that uses all features is the same wherever local training starts.

A very large ensemble has enough parallelism without dividing its trees. As long as the binned data stays below a fixed
size, each task therefore grows whole trees from the root, which needs no aggregation passes and no shuffle.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsecast.models.bins import BinnedDataset, Bins
from lapsecast.models.grid import ModelSpec
from lapsecast.models.trees import estimate_node_count, resolve_max_features
from lapsecast.models.vectors import TrainingSet

# Trees with at most this many nodes use MLlib, whose cost at that size is linear in the row count.
FEW_NODES = 4096
# Maximum number of bin codes (rows x columns) in a subtree grown by a single task.
CODES_PER_BRANCH = 1_500_000
# Ensembles with at least this many trees are parallelized by tree, if the data has at most this many bin codes.
MANY_TREES_THRESHOLD = 500
CODES_PER_WHOLE_TREE = 16_000_000

NODE_TABLE_SCHEMA = "tree int, node bigint, rate double, position int, threshold double, low bigint, high bigint, decrease double"

# A node splits on the threshold of its bin code into children ``low`` and ``low + 1``. Leaves have code 0.
_NODE_DTYPE = np.dtype(
    [
        *((name, "i8") for name in ("tree", "depth", "rows", "ones", "code", "low")),
        ("decrease", "f8"),
    ]
)
_MIN_IMPURITY_DECREASE = 1e-9
# Maximum size (frontier nodes x features) of the feature sampling mask held by a task.
_MAX_DRAWS = 32_000_000


def should_grow_in_branches(train: TrainingSet, spec: ModelSpec) -> bool:
    """Return whether the trees are expected to have many nodes and the data spans multiple partitions."""
    return train.partitions > 1 and estimate_node_count(train, spec) > FEW_NODES


def grow_in_branches(train: BinnedDataset, spec: ModelSpec) -> DataFrame:
    """Return the node table of a single tree fit on all rows, or of ``n_estimators`` trees fit on bootstrap samples."""
    grower = _TreeGrower(train.bins, spec, train.columns)
    max_subtree_rows = max(1, CODES_PER_BRANCH // train.columns)
    top_nodes, frontier, rng = (
        np.zeros(spec.trees, _NODE_DTYPE),
        np.arange(spec.trees),
        grower.chance(),
    )
    top_nodes["tree"], subtree_roots = frontier, []
    while len(frontier):
        top_nodes, frontier = grower.split(
            top_nodes,
            frontier,
            *_aggregate_frontier_counts(train.blocks, grower, top_nodes, frontier),
            rng,
        )
        is_large = top_nodes["rows"][frontier] > max_subtree_rows
        subtree_roots, frontier = [*subtree_roots, *frontier[~is_large]], frontier[
            is_large
        ]
    subtree_roots, ids = np.array(subtree_roots, np.int64), np.arange(len(top_nodes))

    def group_by_subtree(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for coded, subtree_idx in grower.rows_at(batches, top_nodes, subtree_roots):
            order = np.argsort(subtree_idx)
            unique_idx, starts = np.unique(subtree_idx[order], return_index=True)
            chunks = [
                chunk.tobytes()
                for chunk in np.split(coded.take(order, axis=0), starts[1:])
            ]
            yield pa.record_batch(
                {"branch": subtree_roots[unique_idx], "coded": chunks}
            )

    def grow_subtree(chunks: pa.Table) -> pa.Table:
        root = chunks["branch"][0].as_py()
        coded = np.frombuffer(b"".join(chunks["coded"].to_pylist()), grower.bins.dtype)
        nodes = grower.branches(
            top_nodes[[root]], coded.reshape(-1, grower.columns), grower.chance(1, root)
        )
        return grower.table(
            nodes,
            np.r_[
                root,
                len(top_nodes) + 2 * max_subtree_rows * root + np.arange(1, len(nodes)),
            ],
        )

    spark = train.blocks.sparkSession
    num_partitions = max(
        1, math.ceil(top_nodes["rows"][subtree_roots].sum() / max_subtree_rows)
    )
    partitioned_df = train.blocks.mapInArrow(
        group_by_subtree, "branch bigint, coded binary"
    ).repartition(num_partitions, "branch")
    top_nodes_df = spark.createDataFrame(
        grower.table(top_nodes, ids).take(np.setdiff1d(ids, subtree_roots)),
        NODE_TABLE_SCHEMA,
    )
    return (
        partitioned_df.groupBy("branch")
        .applyInArrow(grow_subtree, NODE_TABLE_SCHEMA)
        .union(top_nodes_df.coalesce(1))
    )


def grow_from_roots(train: BinnedDataset, spec: ModelSpec) -> DataFrame:
    """Return the node table for part of a large ensemble, growing its trees in batches within a single task."""
    grower = _TreeGrower(train.bins, spec, train.columns)

    def fit_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = dict(grower.blocks(batches))
        all_rows = np.concatenate([blocks.pop(block_id) for block_id in sorted(blocks)])
        trees_per_batch = max(1, CODES_PER_BRANCH // all_rows.size)
        for first_tree in range(0, spec.trees, trees_per_batch):
            roots = np.zeros(min(trees_per_batch, spec.trees - first_tree), _NODE_DTYPE)
            rng = grower.chance(3, first_tree)
            bootstrap_counts = rng.poisson(
                spec["max_samples"], (len(roots), len(all_rows))
            )
            roots["tree"], roots["rows"] = first_tree + np.arange(
                len(roots)
            ), bootstrap_counts.sum(axis=1)
            roots["ones"] = bootstrap_counts @ all_rows[:, 0].astype(np.int64)
            coded = np.concatenate(
                [all_rows.repeat(repeats, axis=0) for repeats in bootstrap_counts]
            )
            nodes = grower.branches(roots, coded, rng, draws_first=True)
            yield from grower.table(nodes, np.arange(len(nodes))).to_batches()

    return train.blocks.coalesce(1).mapInArrow(fit_trees, NODE_TABLE_SCHEMA)


@dataclass(frozen=True)
class _TreeGrower:
    """Tree-growing steps shared by distributed and local training. The ``frontier`` holds the nodes to split next."""

    bins: Bins
    spec: ModelSpec
    columns: int

    def chance(self, *stream_key: int) -> np.random.Generator:
        return np.random.default_rng([abs(self.spec["random_state"] or 0), *stream_key])

    def blocks(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each block's ID and binned rows, padded to the same number of columns."""
        for block in (block for batch in batches for block in batch.to_pylist()):
            block_rows = np.frombuffer(block["coded"], self.bins.dtype).reshape(
                -1, block["columns"]
            )
            yield block["block"], np.pad(
                block_rows, ((0, 0), (0, self.columns - block["columns"]))
            )

    def rows_at(
        self,
        batches: Iterator[pa.RecordBatch],
        top_nodes: np.ndarray,
        frontier: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the rows that reach the frontier and their indices in it, per block and tree. Sampling is seeded."""
        codes = top_nodes["code"].copy()
        left_children = top_nodes["low"].copy()
        node_to_frontier = _frontier_indices(frontier, len(top_nodes))
        for block_id, block_rows in self.blocks(batches):
            coded = block_rows
            for tree_id in np.unique(top_nodes["tree"][frontier]):
                if self.spec.family != "tree":
                    rng = self.chance(2, tree_id, block_id)
                    sample_idx = rng.integers(
                        len(block_rows),
                        size=rng.poisson(self.spec["max_samples"] * len(block_rows)),
                    )
                    coded = block_rows.take(sample_idx, axis=0)
                node_ids = np.full(len(coded), tree_id)
                active_idx = np.arange(len(coded))
                while len(active_idx := active_idx[codes[node_ids[active_idx]] > 0]):
                    current_nodes = node_ids[active_idx]
                    node_ids[active_idx] = left_children[
                        current_nodes
                    ] + self.bins.exceed(coded, active_idx, codes[current_nodes])
                if len(matched_idx := np.flatnonzero(node_to_frontier[node_ids] >= 0)):
                    yield coded.take(matched_idx, axis=0), node_to_frontier[
                        node_ids[matched_idx]
                    ]

    def branches(
        self,
        nodes: np.ndarray,
        coded: np.ndarray,
        rng: np.random.Generator,
        draws_first: bool = False,
    ) -> np.ndarray:
        """Grow a subtree from each of ``nodes`` and return all nodes. Rows in ``coded`` must be ordered by node.

        With ``draws_first``, each frontier node samples its features up front and counts only those.
        """
        width = self.bins.width
        frontier = np.flatnonzero(nodes["rows"])
        frontier_idx = np.arange(len(frontier)).repeat(nodes["rows"][frontier])
        max_features = resolve_max_features(self.spec["max_features"], width)
        while len(parents := frontier):
            if (
                draws_first
                and max_features < width
                and len(parents) * width <= _MAX_DRAWS
            ):
                feature_mask = _sample_features(len(parents), width, max_features, rng)
                nodes, frontier = self.split(
                    nodes, parents, *self.count_drawn(coded, frontier_idx, feature_mask)
                )
            else:
                nodes, frontier = self.split(
                    nodes, parents, *self.count(coded, frontier_idx), rng
                )
            codes = nodes["code"][parents][frontier_idx]
            children = nodes["low"][parents][frontier_idx] + self.bins.exceed(
                coded, np.arange(len(coded)), codes
            )
            frontier_idx = _frontier_indices(frontier, len(nodes))[
                children * (codes > 0)
            ]
            active_idx = np.flatnonzero(frontier_idx >= 0)
            coded = coded.take(active_idx, axis=0)
            frontier_idx = frontier_idx[active_idx]
        return nodes

    def count(
        self, coded: np.ndarray, places: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted (node, bin code, label) keys and their counts. ``places`` is each row's frontier index."""
        row_offsets = 2 * len(self.bins.positions) * places + coded[:, 0]
        return self._tally(
            (2 * coded[:, 1:].astype(np.int32) + row_offsets[:, None]).ravel(),
            places.max() + 1,
        )

    def count_drawn(
        self, coded: np.ndarray, places: np.ndarray, feature_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Like :meth:`count`, but restricted to each node's features in ``feature_mask`` and excluding code 0."""
        num_numeric = self.bins.numbers
        offsets = places * self.bins.width
        flat_idx = np.flatnonzero(feature_mask[:, :num_numeric].take(places, axis=0))
        row_idx = flat_idx // max(num_numeric, 1)
        entries = [
            (row_idx, coded.take(flat_idx + row_idx * (self.columns - num_numeric) + 1))
        ]
        for column in coded.T[1 + num_numeric :]:
            row_idx = np.flatnonzero(
                feature_mask.take(offsets + self.bins.positions.take(column))
            )
            entries.append((row_idx, column[row_idx]))
        row_idx, codes = map(np.concatenate, zip(*entries))
        row_idx, codes = row_idx.take(
            nonzero_idx := np.flatnonzero(codes > 0)
        ), codes.take(nonzero_idx)
        keys = 2 * (
            len(self.bins.positions) * places.take(row_idx) + codes
        ) + coded.take(row_idx * self.columns)
        return self._tally(keys, len(feature_mask))

    def split(
        self,
        nodes: np.ndarray,
        frontier: np.ndarray,
        keys: np.ndarray,
        counts: np.ndarray,
        rng: np.random.Generator | None = None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply each frontier node's best split, if it reduces impurity. Return all nodes and the new frontier.

        Without an ``rng`` for feature sampling, the counts must come from :meth:`count_drawn`.
        """
        num_codes = len(self.bins.positions)
        min_samples_leaf = self.spec["min_samples_leaf"]
        cumulative = (
            np.r_[0, np.cumsum(counts)],
            np.r_[0, np.cumsum(counts * (keys & 1))],
        )
        if rng:
            bounds = np.searchsorted(keys, 2 * num_codes * np.arange(len(frontier) + 1))
            nodes["rows"][frontier], nodes["ones"][frontier] = (
                np.diff(sums[bounds]) // (self.columns - 1) for sums in cumulative
            )
        rows = nodes["rows"][frontier]
        positives = nodes["ones"][frontier]

        # A split on a bin code sends right the rows with that code or a higher code of the same feature.
        starts, _ = _find_runs(keys >> 1)
        frontier_idx, codes = np.divmod(keys[starts] >> 1, num_codes)
        feature_starts, run_lengths = _find_runs(
            frontier_idx * (self.bins.width + 1) + self.bins.positions[codes]
        )
        ends = np.repeat(
            np.r_[starts, len(keys)][feature_starts + run_lengths], run_lengths
        )
        right_rows, right_positives = (sums[ends] - sums[starts] for sums in cumulative)
        eligible = (
            np.repeat(
                self._considered(
                    frontier_idx[feature_starts], codes[feature_starts] > 0, rng
                ),
                run_lengths,
            )
            if rng
            else True
        )
        eligible = np.flatnonzero(
            eligible
            & (right_rows >= min_samples_leaf)
            & (rows[frontier_idx] - right_rows >= min_samples_leaf)
        )
        frontier_idx, codes, right_rows, right_positives = (
            values[eligible]
            for values in (frontier_idx, codes, right_rows, right_positives)
        )
        left_rows = rows[frontier_idx] - right_rows
        left_positives = positives[frontier_idx] - right_positives
        child_impurity = self._impurity(left_rows, left_positives) + self._impurity(
            right_rows, right_positives
        )
        gains = (
            self._impurity(np.maximum(rows, 1), positives)[frontier_idx]
            - child_impurity
        )

        node_starts, run_lengths = _find_runs(frontier_idx)
        best = np.flatnonzero(
            gains == np.repeat(np.maximum.reduceat(gains, node_starts), run_lengths)
        )
        best = best[_find_runs(frontier_idx[best])[0]]
        best = best[gains[best] > _MIN_IMPURITY_DECREASE]
        parents = frontier[frontier_idx[best]]
        children = np.zeros(2 * len(best), _NODE_DTYPE)
        nodes["code"][parents], nodes["decrease"][parents] = codes[best], gains[best]
        nodes["low"][parents] = len(nodes) + 2 * np.arange(len(best))
        children["tree"], children["depth"] = (
            nodes["tree"][parents].repeat(2),
            nodes["depth"][parents].repeat(2) + 1,
        )
        children["rows"] = np.column_stack([left_rows[best], right_rows[best]]).ravel()
        children["ones"] = np.column_stack(
            [left_positives[best], right_positives[best]]
        ).ravel()
        is_impure = (children["ones"] > 0) & (children["ones"] < children["rows"])
        frontier = len(nodes) + np.flatnonzero(
            is_impure & (children["depth"] < self.spec.depth_limit)
        )
        return np.concatenate([nodes, children]), frontier

    def table(self, nodes: np.ndarray, ids: np.ndarray) -> pa.Table:
        """Convert the nodes to an Arrow table matching :data:`NODE_TABLE_SCHEMA`, using the given node IDs."""
        is_internal = nodes["code"] > 0
        return pa.table(
            {
                "tree": nodes["tree"].astype(np.int32),
                "node": ids,
                "rate": nodes["ones"] / np.maximum(nodes["rows"], 1),
                "position": self.bins.positions[nodes["code"]].astype(np.int32),
                "threshold": self.bins.thresholds[nodes["code"]],
                "low": np.where(is_internal, ids[nodes["low"]], -1),
                "high": np.where(is_internal, ids[nodes["low"] + is_internal], -1),
                "decrease": nodes["decrease"].copy(),
            }
        )

    def _tally(
        self, keys: np.ndarray, frontier_size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        if len(self.bins.positions) * frontier_size > len(keys):
            return np.unique(keys, return_counts=True)
        counts = np.bincount(keys)
        return (keys := np.flatnonzero(counts > 0)), counts[keys]

    def _considered(
        self, places: np.ndarray, is_feature: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Flag the features present at each frontier node that fall in its ``max_features`` sample of all features."""
        width = self.bins.width
        if (
            max_features := resolve_max_features(self.spec["max_features"], width)
        ) == width:
            return is_feature
        num_present = np.bincount(places, is_feature).astype(np.int64)
        order = np.lexsort((rng.random(len(places)), ~is_feature, places))
        ranks = np.empty_like(places)
        ranks[order] = np.arange(len(places)) - np.searchsorted(places, places)
        return (
            ranks
            < rng.hypergeometric(num_present, width - num_present, max_features)[places]
        )

    def _impurity(self, rows: np.ndarray, positives: np.ndarray) -> np.ndarray:
        """Return the impurity weighted by row count, on the same scale as MLlib's trees."""
        if self.spec["criterion"] == "gini":
            return positives / rows * (rows - positives)
        return -sum(
            class_count * np.log2(np.maximum(class_count, 1) / rows)
            for class_count in (positives, rows - positives)
        )


def _aggregate_frontier_counts(
    blocks: DataFrame, grower: _TreeGrower, top_nodes: np.ndarray, frontier: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Aggregate the bin and label counts of the frontier nodes in one pass over all rows."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = counts = np.empty(0, np.int64)
        for coded, frontier_idx in grower.rows_at(batches, top_nodes, frontier):
            block_keys, block_counts = grower.count(coded, frontier_idx)
            keys, inverse = np.unique(np.r_[keys, block_keys], return_inverse=True)
            counts = np.bincount(inverse, np.r_[counts, block_counts]).astype(np.int64)
        yield pa.record_batch({"key": keys, "rows": counts})

    counts_df = (
        blocks.mapInArrow(count_partition, "key bigint, rows bigint")
        .groupBy("key")
        .agg(F.sum("rows"))
    )
    return tuple(
        column.to_numpy() for column in counts_df.toArrow().sort_by("key").columns
    )


def _sample_features(
    frontier_size: int, width: int, max_features: int, rng: np.random.Generator
) -> np.ndarray:
    """Return a (node, feature) mask with ``max_features`` features per node, sampled with Floyd's algorithm."""
    feature_mask = np.zeros(frontier_size * width, bool)
    offsets = width * np.arange(frontier_size)
    for upper_bound in range(width - max_features, width):
        flat_idx = offsets + rng.integers(upper_bound + 1, size=frontier_size)
        feature_mask[
            np.where(feature_mask[flat_idx], offsets + upper_bound, flat_idx)
        ] = True
    return feature_mask.reshape(frontier_size, width)


def _frontier_indices(frontier: np.ndarray, nodes: int) -> np.ndarray:
    """Return each node's index in the frontier, or -1 if it is not in the frontier."""
    indices = np.full(nodes, -1)
    indices[frontier] = np.arange(len(frontier))
    return indices


def _find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    starts = np.flatnonzero(np.r_[len(values) > 0, values[1:] != values[:-1]])
    return starts, np.diff(np.r_[starts, len(values)])
