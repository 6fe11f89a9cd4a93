"""Fixed-radius sums and single-linkage clustering, without materializing pairs of points.

Rows that share coordinates are first aggregated into one source, and :mod:`lapsecast.operators.tiles` co-locates
nearby points in one task. Within a task, bounding boxes of sources entirely inside or outside the radius are
handled in bulk, and pointwise distances are computed only for boxes on the boundary.
"""

from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct

from lapsecast.functions.geo import COORDINATE_COLUMNS, chord_km, has_valid_coordinates
from lapsecast.operators.components import connected_components
from lapsecast.operators.joins import (
    lookup_join,
    salted_lookup_join,
    union_by_name,
    join_group_summary,
)
from lapsecast.operators.kdtree import Boxes, squared_distances
from lapsecast.operators.tiles import AXES, SkewedTiles, TilingConfig
from lapsecast.sources.workspace import materialize

_QUERIES_PER_BOX = 128
_SOURCES_PER_BOX = 64


def sum_within_radius(
    rows: DataFrame,
    sources: DataFrame,
    radius_km: float,
    weights: Mapping[str, Column],
    by: Sequence[str] = (),
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """For each row, sum integer ``weights`` over the sources at most ``radius_km`` away.

    Both DataFrames have ``latitude``, ``longitude`` and the ``by`` columns, which act as join keys. The other
    columns of ``rows`` identify a row and are returned. Rows without valid coordinates get zeros.
    """
    keys = [column for column in rows.columns if column not in COORDINATE_COLUMNS]
    weight_columns = list(weights)
    reach = chord_km(radius_km)
    sums = [coalesce(F.sum(name), lit(0)).alias(name) for name in weight_columns]
    source_totals = (
        sources.where(has_valid_coordinates())
        .withColumns(dict(weights))
        .groupBy(*by, *COORDINATE_COLUMNS)
        .agg(*sums)
    )
    zeros = rows.where(~has_valid_coordinates()).select(
        *keys, *(lit(0).cast("bigint").alias(name) for name in weight_columns)
    )
    sum_tile = partial(_sum_in_tile, keys=keys, weights=weight_columns, reach=reach)
    totals, skewed = tiling.compare(
        rows.where(has_valid_coordinates()),
        source_totals,
        by,
        reach,
        sum_tile,
        zeros.schema.simpleString(),
    )
    if skewed:
        covered = join_group_summary(
            skewed.covered,
            skewed.sources.groupBy(skewed.source_chunk).agg(*sums),
            skewed.source_chunk,
        )
        covered_totals = join_group_summary(
            skewed.queries,
            covered.groupBy(skewed.query_chunk).agg(*sums),
            skewed.query_chunk,
        )
        totals = (
            union_by_name([totals, covered_totals.select(totals.columns)])
            .groupBy(*keys)
            .agg(*sums)
        )
    return union_by_name([totals, zeros])


def cluster_within_radius(
    rows: DataFrame,
    id_columns: Sequence[str],
    radius_km: float,
    by: Sequence[str] = (),
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Cluster rows with valid coordinates by single linkage, connecting points at most ``radius_km`` apart.

    Adds ``cluster``, a struct of the smallest ``id_columns`` among the members, and ``cluster_size``. Each tile
    first reduces its points to local clusters, so only clusters that span tiles need to be merged.
    The ``by`` columns must not be null.
    """
    rows = rows.where(has_valid_coordinates())
    reach = chord_km(radius_km)
    nodes = rows.groupBy(*by, *COORDINATE_COLUMNS).agg(
        F.min(struct(*id_columns, *by)).alias("node"), count("*").alias("members")
    )
    nodes = materialize(nodes)
    points = nodes.drop("members")
    node_type = nodes.schema["node"].dataType.simpleString()
    cluster_tile = partial(_cluster_in_tile, reach=reach)
    local_clusters, skewed = tiling.compare(
        points, points, by, reach, cluster_tile, f"node {node_type}, hub {node_type}"
    )
    local_clusters = materialize(
        union_by_name([local_clusters, *_link_covered_chunks(skewed)])
        if skewed
        else local_clusters
    )

    # A node shared by several local clusters connects their representatives (hubs).
    first_hubs = local_clusters.groupBy("node").agg(F.min("hub").alias("first_hub"))
    hub_edges = lookup_join(local_clusters, first_hubs, ["node"]).select(
        col("hub").alias("a"), col("first_hub").alias("b")
    )
    roots = connected_components(hub_edges).withColumnRenamed("node", "first_hub")
    node_roots = lookup_join(
        lookup_join(nodes, first_hubs, ["node"]), roots, ["first_hub"]
    )
    node_roots = materialize(
        node_roots.withColumn("root", coalesce("root", "first_hub"))
    )

    min_member_id = F.min(
        struct(*(col("node")[column].alias(column) for column in id_columns))
    )
    clusters = node_roots.groupBy("root").agg(
        min_member_id.alias("cluster"), F.sum("members").alias("cluster_size")
    )
    assignments = salted_lookup_join(
        node_roots, clusters, ["root"], COORDINATE_COLUMNS
    ).select(*by, *COORDINATE_COLUMNS, "cluster", "cluster_size")
    return salted_lookup_join(rows, assignments, [*COORDINATE_COLUMNS, *by], id_columns)


def _link_covered_chunks(skewed: SkewedTiles) -> Iterator[DataFrame]:
    """Yield edges that merge chunk pairs entirely within the radius: each node to its chunk's hub, and hub to hub."""
    pairs = skewed.covered
    for points, chunk_key, endpoint in (
        (skewed.queries, skewed.query_chunk, "a"),
        (skewed.sources, skewed.source_chunk, "b"),
    ):
        hubs = points.groupBy(chunk_key).agg(F.min("node").alias(endpoint))
        hubs = materialize(
            lookup_join(
                hubs,
                skewed.covered.select(chunk_key),
                chunk_key,
                "semi",
                null_safe=True,
            )
        )
        pairs = lookup_join(pairs, hubs, chunk_key, null_safe=True)
        yield lookup_join(points, hubs, chunk_key, "inner", null_safe=True).select(
            "node", col(endpoint).alias("hub")
        )
    yield pairs.select("b", "a").toDF("node", "hub")


def _matrix(table: pa.Table, columns: Sequence[str]) -> np.ndarray:
    return np.column_stack([table[column].to_numpy() for column in columns]).astype(
        np.float64
    )


def _iter_box_neighborhoods(
    queries: np.ndarray, sources: np.ndarray, boxes: Boxes, reach: float
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Run a radius search for each bounding box of queries.

    Yields the box's query indices, a mask of the source boxes entirely within ``reach`` of all those queries,
    the indices of the boundary sources, and a mask of the (query, boundary source) pairs within ``reach``.
    """
    for query_idx in Boxes.around(queries, _QUERIES_PER_BOX):
        min_sq_distances, max_sq_distances = boxes.squared_range(queries[query_idx])
        covered = max_sq_distances <= reach**2
        boundary_idx = boxes.members_of(~covered & (min_sq_distances <= reach**2))
        yield query_idx, covered, boundary_idx, squared_distances(
            queries[query_idx], sources[boundary_idx]
        ) <= reach**2


def _sum_in_tile(
    rows: pa.Table, sources: pa.Table, keys: list[str], weights: list[str], reach: float
) -> pa.Table:
    sums = np.zeros((len(rows), len(weights)))
    if len(rows) and len(sources):
        positions = _matrix(sources, AXES)
        values = _matrix(sources, weights)
        boxes = Boxes.around(positions, _SOURCES_PER_BOX)
        box_sums = np.add.reduceat(values[boxes.members], boxes.starts)
        for query_idx, covered, boundary_idx, in_radius in _iter_box_neighborhoods(
            _matrix(rows, AXES), positions, boxes, reach
        ):
            sums[query_idx] = (
                box_sums[covered].sum(axis=0) + in_radius @ values[boundary_idx]
            )
    return pa.table(
        {
            **{key: rows[key] for key in keys},
            **dict(zip(weights, sums.T.astype(np.int64))),
        }
    )


def _cluster_in_tile(rows: pa.Table, sources: pa.Table, reach: float) -> pa.Table:
    """Label the rows, and the sources within ``reach`` of them, with their local cluster's representative (``hub``)."""
    hubs = np.arange(len(rows) + len(sources))
    if len(rows) and len(sources):
        positions = _matrix(sources, AXES)
        boxes = Boxes.around(positions, _SOURCES_PER_BOX)
        source_hubs = hubs[len(rows) :]
        for query_idx, covered, boundary_idx, in_radius in _iter_box_neighborhoods(
            _matrix(rows, AXES), positions, boxes, reach
        ):
            if covered.any():
                connected_idx = np.concatenate(
                    [query_idx, len(rows) + boxes.members_of(covered)]
                )
                _union_clusters(
                    hubs, connected_idx, np.full_like(connected_idx, query_idx[0])
                )
            query_pos, source_pos = np.nonzero(
                in_radius & (hubs[query_idx, None] != source_hubs[boundary_idx])
            )
            _union_clusters(
                hubs, query_idx[query_pos], len(rows) + boundary_idx[source_pos]
            )
    nodes = pa.chunked_array(
        rows["node"].chunks + sources["node"].chunks, rows["node"].type
    )
    linked_idx = np.flatnonzero(hubs < len(rows))
    return pa.table(
        {"node": nodes.take(linked_idx), "hub": nodes.take(hubs[linked_idx])}
    )


def _union_clusters(parents: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the clusters of each ``a`` and ``b`` in place (union-find), rooting each cluster at its smallest index."""
    while (unmerged := parents[a] != parents[b]).any():
        a, b = a[unmerged], b[unmerged]
        np.minimum.at(
            parents,
            np.maximum(parents[a], parents[b]),
            np.minimum(parents[a], parents[b]),
        )
        while ((grandparents := parents[parents]) != parents).any():
            parents[:] = grandparents
