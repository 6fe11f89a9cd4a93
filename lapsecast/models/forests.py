"""Random forests and bagged trees, stored as a manifest of sub-forests that are scored in batches.

Neither saving nor scoring loads the whole forest into memory. The score is the mean of the trees' positive rates,
so each pass over the rows broadcasts as many sub-forests as fit and adds their predictions to a running sum.
"""

import posixpath
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_repeat, arrow_udf, col, lit

from lapsecast.models.base import Model
from lapsecast.models.forest_parts import SubForest
from lapsecast.models.grid import ModelSpec
from lapsecast.models.vectors import TrainingSet, extract_dense_columns, unwrap_vector
from lapsecast.sources import filesystem
from lapsecast.sources.workspace import materialize

# Maximum number of nodes broadcast per pass (about 40 MB). A larger sub-forest gets its own pass.
NODES_PER_PASS = 1_000_000

_MAX_VALUES_PER_BATCH = 1 << 18
_MANIFEST_FILE = "parts.json"
_SUMS_COLUMN = "_forest_sums"


class _TreeArrays(NamedTuple):
    """A sub-forest's nodes as parallel arrays, ordered by tree. ``children`` holds each node's low and high child.

    ``used`` lists the distinct feature positions, and ``columns`` maps each node to its index in ``used``.
    """

    roots: np.ndarray
    positions: np.ndarray
    thresholds: np.ndarray
    children: np.ndarray
    rates: np.ndarray
    decreases: np.ndarray
    used: np.ndarray
    columns: np.ndarray


class _TreeSelection(NamedTuple):
    """Selects the first ``trees`` trees of a sub-forest, truncated at ``depth``, for the model at index ``model``."""

    model: int
    trees: int
    depth: int


@dataclass(frozen=True)
class ForestModel(Model):
    """An ensemble of the first ``trees`` trees in ``parts``, truncated at ``depth``.

    ``home`` is a directory that contains the sub-forests and is only retained or moved as a unit, such as a run
    directory. Saving the model under it references the sub-forests by relative path; saving elsewhere copies them.
    """

    parts: Sequence[SubForest]
    trees: int
    depth: int
    home: str | None = None

    def with_score(self, rows: DataFrame, output: str) -> DataFrame:
        return self.with_scores(rows, {output: self})

    @classmethod
    def with_scores(
        cls, rows: DataFrame, models: Mapping[str, "ForestModel"]
    ) -> DataFrame:
        """Add a score column per model, traversing shared trees only once. Streaming input retains all broadcasts."""
        selections: dict[SubForest, list[_TreeSelection]] = {}
        for index, model in enumerate(models.values()):
            for part, num_trees in model._trees_per_part():
                selections.setdefault(part, []).append(
                    _TreeSelection(index, num_trees, model.depth)
                )
        spark, broadcast = rows.sparkSession, None
        rows = rows.withColumn(_SUMS_COLUMN, array_repeat(lit(0.0), len(models)))
        for parts in _group_into_passes(list(selections)):
            if broadcast and not rows.isStreaming:
                rows = materialize(rows)
                broadcast.destroy()
            broadcast = spark.sparkContext.broadcast(
                [(_read_trees(spark, part), selections[part]) for part in parts]
            )
            rows = rows.withColumn(
                _SUMS_COLUMN, _add_tree_predictions(broadcast, len(models))
            )
        means = {
            output: col(_SUMS_COLUMN)[index] / model.trees
            for index, (output, model) in enumerate(models.items())
        }
        return rows.withColumns(means).drop(_SUMS_COLUMN)

    def importances(self, spark: SparkSession, width: int) -> np.ndarray:
        totals = np.zeros(width)
        for part, num_trees in self._trees_per_part():
            trees = _read_trees(spark, part)
            nodes = trees.roots[:num_trees]
            for _ in range(self.depth):
                nodes = nodes[trees.positions[nodes] >= 0]
                np.add.at(totals, trees.positions[nodes], trees.decreases[nodes])
                nodes = trees.children[nodes].ravel()
        return totals

    def save(self, spark: SparkSession, path: str) -> None:
        saved_parts = []
        for index, part in enumerate(self.parts):
            if self.home and path.startswith(f"{self.home}/"):
                saved_parts.append(
                    replace(part, folder=posixpath.relpath(part.folder, path))
                )
            else:
                saved_parts.append(replace(part, folder=f"part-{index}"))
                filesystem.copy(spark, part.folder, f"{path}/{saved_parts[-1].folder}")
        manifest = {
            "parts": list(map(asdict, saved_parts)),
            "trees": self.trees,
            "depth": self.depth,
        }
        filesystem.write_json(spark, f"{path}/{_MANIFEST_FILE}", manifest)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ForestModel":
        manifest = filesystem.read_json(spark, f"{path}/{_MANIFEST_FILE}")
        parts = [
            SubForest(
                **{**part, "folder": filesystem.join(spark, path, part["folder"])}
            )
            for part in manifest["parts"]
        ]
        return cls(parts, manifest["trees"], manifest["depth"])

    def _trees_per_part(self) -> Iterator[tuple[SubForest, int]]:
        remaining = self.trees
        for part in self.parts:
            yield part, min(remaining, part.trees)
            remaining -= part.trees


def assemble_forest(
    train: TrainingSet, spec: ModelSpec, *parts: SubForest
) -> ForestModel:
    """Build a random forest, bagging or decision tree model from its fitted sub-forests."""
    return ForestModel(parts, spec.trees, spec.depth_limit, train.home)


def _group_into_passes(parts: Sequence[SubForest]) -> Iterator[list[SubForest]]:
    batch, num_nodes = [], 0
    for part in parts:
        if batch and num_nodes + part.nodes > NODES_PER_PASS:
            yield batch
            batch, num_nodes = [], 0
        batch.append(part)
        num_nodes += part.nodes
    yield batch


def _read_trees(spark: SparkSession, part: SubForest) -> _TreeArrays:
    table = (
        part.node_table(spark)
        .toArrow()
        .sort_by([("tree", "ascending"), ("node", "ascending")])
    )
    nodes = {name: table[name].to_numpy() for name in table.column_names}
    offsets = nodes["tree"].astype(np.int64) * (int(nodes["node"].max()) + 1)
    children = np.column_stack([nodes["low"], nodes["high"]]) + offsets[:, None]
    children = np.searchsorted(nodes["node"] + offsets, children).astype(np.int32)
    roots = np.flatnonzero(np.diff(nodes["tree"], prepend=-1))
    used = np.unique(positions := nodes["position"])
    columns = np.searchsorted(used, positions).astype(np.int32)
    return _TreeArrays(
        roots,
        positions,
        nodes["threshold"],
        children,
        nodes["rate"],
        nodes["decrease"],
        used,
        columns,
    )


def _add_tree_predictions(parts: Broadcast, models: int) -> Column:
    @arrow_udf("array<double>")
    def add_rates(vectors: pa.Array, running_sums: pa.Array) -> pa.Array:
        sums = running_sums.flatten().to_numpy().reshape(-1, models).copy()
        for trees, selections in parts.value:
            batch_size = max(
                1, _MAX_VALUES_PER_BATCH // max(len(trees.roots), len(trees.used))
            )
            for start in range(0, len(sums), batch_size):
                values = extract_dense_columns(
                    vectors[start : start + batch_size], trees.used
                )
                _traverse_trees(
                    trees, values, selections, sums[start : start + batch_size]
                )
        return pa.ListArray.from_arrays(
            np.arange(0, sums.size + 1, models, np.int32), sums.ravel()
        )

    return add_rates(unwrap_vector(), _SUMS_COLUMN)


def _traverse_trees(
    trees: _TreeArrays,
    values: np.ndarray,
    shares: list[_TreeSelection],
    sums: np.ndarray,
) -> None:
    """Traverse the trees level by level for all rows, adding each model's predictions to ``sums`` in place."""
    node_matrix = np.tile(
        trees.roots[: max(selection.trees for selection in shares)], (len(values), 1)
    )
    nodes = node_matrix.ravel()
    active = np.arange(node_matrix.size)
    for depth in range(1, max(selection.depth for selection in shares) + 1):
        active = active[trees.positions[nodes[active]] >= 0]
        current = nodes[active]
        is_high = (
            values[active // node_matrix.shape[1], trees.columns[current]]
            > trees.thresholds[current]
        )
        nodes[active] = trees.children.ravel()[2 * current + is_high]
        for selection in shares:
            if selection.depth == depth:
                sums[:, selection.model] += trees.rates[
                    node_matrix[:, : selection.trees]
                ].sum(axis=1)
