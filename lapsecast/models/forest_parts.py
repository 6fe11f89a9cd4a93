"""Train forests and bagging ensembles as seeded sub-forests, each fitted, persisted and then released from memory.

The trees of an ensemble are independent, so the Spark driver never needs to hold all of them. Ensembles that
differ only in size and depth also share sub-forests: a smaller one uses the first trees of a larger one,
and a shallower one stops traversal early, since no split depends on the levels below it. Single decision
trees of different depths share one persisted tree in the same way.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    greatest,
    lit,
    size,
    try_divide,
    when,
)

from lapsecast.models.bins import BinnedDataset
from lapsecast.models.branches import (
    CODES_PER_WHOLE_TREE,
    NODE_TABLE_SCHEMA,
    grow_from_roots,
    grow_in_branches,
)
from lapsecast.models.grid import ModelSpec
from lapsecast.models.trees import estimate_node_count, grow_trees
from lapsecast.models.vectors import ROWS_PER_TASK, TrainingSet
from lapsecast.sources import filesystem
from lapsecast.sources.fingerprints import settings_fingerprint
from lapsecast.sources.outputs import find_current_version, new_version

# A sub-forest has as many trees as fit within both limits, and at least one. The first caps the nodes held on the
# driver. The second caps task memory, since a task keeps a bootstrap count and a node for each (row, tree) pair.
NODES_PER_PART = 400_000
ROWS_TIMES_TREES_PER_TASK = 1_100_000

_PART_FILE = "part.json"
# The subset of MLlib's saved forest schema needed for scoring and explanations.
_SAVED_NODES_SCHEMA = """treeID int, nodeData struct<
    id int, prediction double, impurityStats array<double>, gain double, leftChild int, rightChild int,
    split struct<featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int>>"""


@dataclass(frozen=True)
class SubForest:
    """A sub-forest persisted in ``folder``, as a Parquet node table if ``in_branches`` and in MLlib format otherwise."""

    folder: str
    trees: int
    nodes: int
    in_branches: bool = False

    def node_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per ``tree`` and ``node``, with its positive ``rate``, split and total impurity ``decrease``.

        Rows whose feature at ``position`` is at most ``threshold`` go to the ``low`` child, the rest to ``high``.
        Leaves have position -1, and the root has the smallest node ID in its tree.
        """
        if self.in_branches:
            return spark.read.schema(NODE_TABLE_SCHEMA).parquet(self.folder)
        nodes_df = (
            spark.read.schema(_SAVED_NODES_SCHEMA)
            .parquet(f"{self.folder}/data")
            .select("treeID", "nodeData.*")
        )
        # Regression trees store a count and two sums per node; classification trees store the two class counts.
        stats = col("impurityStats")
        is_categorical = col("split.numCategories") > 0
        row_count = when(size(stats) == 2, stats[0] + stats[1]).otherwise(stats[0])
        split_value = get("split.leftCategoriesOrThreshold", 0)
        swap_children = is_categorical & (split_value == 1)
        return nodes_df.select(
            col("treeID").alias("tree"),
            col("id").alias("node"),
            coalesce(try_divide(stats[1], row_count), lit(0.0)).alias("rate"),
            col("split.featureIndex").alias("position"),
            when(is_categorical, 0.5)
            .otherwise(coalesce(split_value, lit(0.0)))
            .alias("threshold"),
            when(swap_children, col("rightChild"))
            .otherwise(col("leftChild"))
            .alias("low"),
            when(swap_children, col("leftChild"))
            .otherwise(col("rightChild"))
            .alias("high"),
            (greatest("gain", lit(0.0)) * row_count).alias("decrease"),
        )


def plan_sub_forests(
    ensembles: Sequence[ModelSpec], train: TrainingSet
) -> dict[str, list[ModelSpec]]:
    """Map each ensemble name to its ordered sub-forest specs. Sub-forests with the same name are identical."""
    specs_by_fingerprint = defaultdict(list)
    for spec in ensembles:
        specs_by_fingerprint[
            settings_fingerprint(
                {**spec.parameters, "n_estimators": None, "max_depth": None}
            )
        ].append(spec)
    plans = {}
    for specs in specs_by_fingerprint.values():
        parts = list(_shared_sub_forests(specs, train))
        plans |= {
            spec.name: [part for first_tree, part in parts if first_tree < spec.trees]
            for spec in specs
        }
    return plans


def _shared_sub_forests(
    specs: Sequence[ModelSpec], train: TrainingSet
) -> Iterator[tuple[int, ModelSpec]]:
    """Yield (first tree index, sub-forest spec) pairs. Each tree gets the depth of the deepest ensemble using it."""
    planned_trees = 0
    for spec in sorted(specs, key=lambda spec: (-spec.depth_limit, -spec.trees)):
        if (remaining_trees := spec.trees - planned_trees) <= 0:
            continue
        task_rows = min(train.size, ROWS_PER_TASK)
        tree_limits = (
            NODES_PER_PART // estimate_node_count(train, spec),
            ROWS_TIMES_TREES_PER_TASK // task_rows,
        )
        num_parts = math.ceil(remaining_trees / max(1, min(tree_limits)))
        for start, end in pairwise(
            planned_trees + remaining_trees * i // num_parts
            for i in range(num_parts + 1)
        ):
            overrides = {
                "n_estimators": end - start,
                "max_depth": spec.depth_limit,
                "random_state": _sub_forest_seed(spec, start),
            }
            parameters = {**spec.parameters, **overrides}
            yield start, replace(
                spec,
                name=f"trees-{start}-{settings_fingerprint(parameters)}",
                parameters=parameters,
            )
        planned_trees += remaining_trees


def _sub_forest_seed(spec: ModelSpec, first_tree: int) -> int:
    """Derive a sub-forest's seed. MLlib adds the partition index to it, so an ensemble's seeds must be far apart."""
    seed = spec["random_state"] or 0
    return (
        seed
        if spec.family == "tree"
        else int(np.random.default_rng([abs(seed), first_tree]).integers(2**62))
    )


def write_nodes(nodes: DataFrame, folder: str) -> int:
    """Write a node table as Parquet and return its node count."""
    nodes.write.parquet(folder)
    return nodes.sparkSession.read.schema(NODE_TABLE_SCHEMA).parquet(folder).count()


def stored_part(
    train: TrainingSet,
    plan: ModelSpec,
    parts_folder: str,
    binned: BinnedDataset | None = None,
    among_many: bool = False,
) -> SubForest:
    """Return the planned sub-forest from ``parts_folder``, training it first unless a complete version exists.

    Training uses :func:`grow_in_branches` if ``binned`` is given and MLlib otherwise. If the trees belong to a large
    ensemble (``among_many``) and the binned data is small enough, it uses :func:`grow_from_roots` instead.
    """
    spark = train.rows.sparkSession
    path = f"{parts_folder}/{plan.name}"
    if not (folder := find_current_version(spark, path)):
        with new_version(spark, path) as folder:
            if binned:
                from_roots = (
                    among_many and train.size * binned.columns <= CODES_PER_WHOLE_TREE
                )
                nodes_df = (grow_from_roots if from_roots else grow_in_branches)(
                    binned, plan
                )
                num_nodes = write_nodes(nodes_df, f"{folder}/forest")
            else:
                forest = grow_trees(train, plan)
                forest.write().session(spark).save(f"{folder}/forest")
                num_nodes = forest.totalNumNodes
            metadata = {
                "trees": plan.trees,
                "nodes": num_nodes,
                "in_branches": bool(binned),
            }
            filesystem.write_json(spark, f"{folder}/{_PART_FILE}", metadata)
    return SubForest(
        f"{folder}/forest", **filesystem.read_json(spark, f"{folder}/{_PART_FILE}")
    )
