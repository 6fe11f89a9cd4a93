"""Connected components by alternating large-star and small-star contraction.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number
of iterations grows with the logarithm of a component's size rather than with its diameter, and
salted joins distribute the edges to the root of a giant component across many tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    when,
)

from lapsecast.operators.joins import salted_lookup_join
from lapsecast.sources.workspace import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the edge list (``a``, ``b``) to its ``root``, the minimum node of its component.

    Roots have no row of their own. Nodes may be of any orderable type, including structs.
    """
    endpoints = greatest("a", "b").alias("node"), least("a", "b").alias("root")
    edges = materialize(
        input_edges.where(col("a") != col("b")).select(*endpoints).distinct()
    )
    while not _has_converged(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges


def _min_root_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbor, if smaller."""
    joined_df = salted_lookup_join(
        edges,
        _min_root_per_node(edges).withColumnRenamed("node", "root"),
        ["root"],
        ["node"],
    )
    return joined_df.select("node", coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all of its smaller neighbors to the minimum among them."""
    source_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    joined_df = salted_lookup_join(edges, _min_root_per_node(edges), ["node"], ["root"])
    return joined_df.select(source_node, "least").toDF("node", "root").distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node has a single root and no root has a root of its own."""
    endpoints = edges.select("node", lit(True).alias("is_upper")).union(
        edges.select("root", lit(False))
    )
    is_unconverged = bool_or("is_upper") & (count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(is_unconverged.alias("unsettled"))
        .where("unsettled")
        .isEmpty()
    )
