"""A k-nearest-neighbor join by Euclidean distance.

The training rows are spatially partitioned into blocks of bounded size. Each query first searches its home
block to get an upper bound on its k-th neighbor distance, and is then replicated only to the blocks within
that bound. A task processes one block and one chunk of queries, and returns at most k rows per query.

A point may also have any number of binary features, stored sparsely as the indices of its ones. They can only
increase a distance, so the bounds from the dense coordinates hold, and their cost scales with the number of ones.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    collect_list,
    count,
    flatten,
    lit,
    sort_array,
    when,
    xxhash64,
)

from lapsecast.operators.block_directory import partition_into_blocks
from lapsecast.operators.cogroups import to_list_array, to_matrix, cogroup_in_chunks
from lapsecast.operators.kdtree import Boxes, squared_distances
from lapsecast.operators.ranking import top_n_per_group
from lapsecast.sources.tables import create_small_table
from lapsecast.sources.workspace import materialize

BLOCK_ROWS = 50_000
QUERIES_PER_TASK = 6_000

_NEIGHBORS_SCHEMA = (
    "neighbors array<struct<distance double, neighbor_id bigint, neighbor_label int>>"
)
_MAX_VALUES_IN_MEMORY = 2**24
_TRAIN_ROWS_PER_BOX = 160
_QUERIES_PER_BOX = 32
# Relative tolerance added to distances wherever rounding could otherwise prune a true neighbor.
_ROUNDING_TOLERANCE = 1e-9


def nearest_neighbors(
    queries: DataFrame,
    train: DataFrame,
    k: int,
    thoroughness: float = 1.0,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Find each query's ``k`` nearest training rows, ordered by distance and then by ``neighbor_id``.

    Both DataFrames have ``point``, an array of finite doubles, and may have ``flags``, the distinct indices of
    the binary features that are set to 1. ``train`` also has a unique ``neighbor_id`` and a
    ``neighbor_label``. The other columns of ``queries`` identify a query and are returned with
    ``neighbors``, an array of (distance, neighbor_id, neighbor_label). The result is empty if ``train`` is empty.

    The search is exact when ``thoroughness`` is 1. Lower values scan only the regions within that fraction
    of the exact search's squared radius, which trades some recall for speed.
    """
    feature_columns = ["point", "flags"] if "flags" in train.columns else ["point"]
    keys = [column for column in queries.columns if column not in feature_columns]
    result_schema = f"{_nullable_ddl(queries.select(*keys))}, {_NEIGHBORS_SCHEMA}"
    # Among training rows with identical features, only the k with the smallest ids can be neighbors.
    train = train.select(
        xxhash64(*feature_columns).alias("_hash"),
        *feature_columns,
        "neighbor_id",
        "neighbor_label",
    )
    train = materialize(
        top_n_per_group(
            train, ["_hash", *feature_columns], ["neighbor_id"], k, "_copy"
        ).drop("_hash", "_copy")
    )
    train_count, width = train.agg(count("*"), F.max(array_size("point"))).first()
    if not train_count:
        return create_small_table(queries.sparkSession, [], result_schema)

    block_rows = min(block_rows, _MAX_VALUES_IN_MEMORY // width)
    chunk_rows = (min(QUERIES_PER_TASK, _MAX_VALUES_IN_MEMORY // width), 2 * block_rows)
    probes = queries.withColumn("_limit", lit(math.inf))
    block_key = ["_block"] if train_count > block_rows else []
    if block_key:
        train, directory = partition_into_blocks(train, train_count, width, block_rows)
        home_probes = directory.with_home(probes)
        find_limits = partial(
            _add_search_limits, columns=queries.columns, width=width, k=k
        )
        limits = cogroup_in_chunks(
            home_probes,
            train,
            block_key,
            find_limits,
            f"{_nullable_ddl(queries)}, _limit double",
            chunk_rows,
        )
        limits = materialize(
            limits.groupBy(*queries.columns).agg(F.min("_limit").alias("_limit"))
        )
        probes = directory.with_blocks_in_reach(
            limits,
            lambda batch, lower_bounds: _shrink_search_limit(
                batch["_limit"].to_numpy(), lower_bounds, thoroughness
            ),
        )
        # A query's home block is searched without a distance limit.
        probes = probes.withColumn(
            "_limit", when(col("_is_home"), math.inf).otherwise(col("_limit"))
        )

    find_neighbors = partial(
        _find_neighbors_in_block, keys=keys, width=width, k=k, thoroughness=thoroughness
    )
    block_neighbors = cogroup_in_chunks(
        probes, train, block_key, find_neighbors, result_schema, chunk_rows
    )
    top_k = F.slice(sort_array(flatten(collect_list("neighbors"))), 1, k)
    return block_neighbors.groupBy(*keys).agg(top_k.alias("neighbors"))


def _nullable_ddl(rows: DataFrame) -> str:
    return rows.schema.toNullable().toDDL()


@dataclass(frozen=True)
class _Points:
    """An in-memory batch of points: a dense coordinate matrix and optional sparse binary flags."""

    dense: np.ndarray
    flags: pa.ListArray | None

    @classmethod
    def of(cls, rows: pa.Table, width: int) -> "_Points":
        flags = rows["flags"].combine_chunks() if "flags" in rows.schema.names else None
        return cls(to_matrix(rows["point"], width), flags)

    def __getitem__(self, rows: np.ndarray) -> "_Points":
        return _Points(
            self.dense.take(rows, axis=0),
            None if self.flags is None else self.flags.take(rows),
        )

    def squared_distances(self, others: "_Points") -> tuple[np.ndarray, np.ndarray]:
        """Return the squared distances from this small batch to ``others``, and the flags' exact contribution."""
        distances = squared_distances(self.dense, others.dense)
        if self.flags is None:
            return distances, np.broadcast_to(0.0, distances.shape)
        encoded_flags = self.flags.flatten().dictionary_encode()
        has_flag = np.zeros((len(distances), len(encoded_flags.dictionary)))
        has_flag[self.flags.value_parent_indices(), encoded_flags.indices] = 1
        codes = pc.index_in(others.flags.flatten(), encoded_flags.dictionary)
        parent_idx, codes = (
            others.flags.value_parent_indices().filter(codes.is_valid()),
            codes.drop_null().to_numpy(),
        )
        shared_counts = np.array(
            [
                np.bincount(parent_idx, flags[codes], len(others.dense))
                for flags in has_flag
            ]
        )
        flag_distances = (
            has_flag.sum(axis=1)[:, None]
            + others.flags.value_lengths().to_numpy()
            - 2 * shared_counts
        )
        return distances + flag_distances, flag_distances


def _shrink_search_limit(
    limit: np.ndarray, lower_bound: np.ndarray, thoroughness: float
) -> np.ndarray:
    """Shrink the squared search radius towards ``lower_bound``, within which there are no training rows."""
    return (thoroughness * limit + (1 - thoroughness) * lower_bound) * (
        1 + _ROUNDING_TOLERANCE
    )


def _add_search_limits(
    queries: pa.Table, train: pa.Table, columns: list[str], width: int, k: int
) -> pa.Table:
    """Add an upper bound on each query's squared k-th neighbor distance, or infinity if the block has under k rows."""
    limits = np.full(len(queries), math.inf)
    if len(queries) and len(train) >= k:
        query_points = _Points.of(queries, width)
        train_points = _Points.of(train, width)
        boxes = Boxes.around(train_points.dense, _TRAIN_ROWS_PER_BOX)
        for batch_idx in Boxes.around(query_points.dense, _QUERIES_PER_BOX):
            points = query_points[batch_idx]
            train_idx = boxes.members_of(
                _closest_boxes(boxes, boxes.squared_gaps(points.dense), k)
            )
            limits[batch_idx] = _kth_distance_limit(
                points.dense, points.squared_distances(train_points[train_idx])[0], k
            )
    return queries.select(columns).append_column("_limit", pa.array(limits))


def _find_neighbors_in_block(
    queries: pa.Table,
    train: pa.Table,
    keys: list[str],
    width: int,
    k: int,
    thoroughness: float,
) -> pa.Table:
    query_idx, train_idx, sq_distances = _search_block(
        queries, train, width, k, thoroughness
    )
    matches = train.select(["neighbor_id", "neighbor_label"]).take(train_idx)
    fields = [
        pa.array(np.sqrt(sq_distances)),
        *(column.combine_chunks() for column in matches.columns),
    ]
    neighbors = to_list_array(
        query_idx,
        pa.StructArray.from_arrays(fields, ["distance", *matches.column_names]),
        len(queries),
    )
    return (
        queries.select(keys)
        .append_column("neighbors", neighbors)
        .take(np.flatnonzero(np.bincount(query_idx)))
    )


def _search_block(
    queries: pa.Table, train: pa.Table, width: int, k: int, thoroughness: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find up to ``k`` neighbors within each query's limit.

    Returns parallel arrays of query indices (ascending), training row indices and squared distances.
    """
    if not len(queries) or not len(train):
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
    query_points = _Points.of(queries, width)
    train_points = _Points.of(train, width)
    limits = queries["_limit"].to_numpy()
    neighbor_ids = train["neighbor_id"].to_numpy()
    k = min(k, len(train))
    boxes = Boxes.around(train_points.dense, _TRAIN_ROWS_PER_BOX)
    results = []
    for batch_idx in Boxes.around(query_points.dense, _QUERIES_PER_BOX):
        points = query_points[batch_idx]
        query_idx, train_idx, flag_distances = _candidates(
            points, limits[batch_idx], train_points, boxes, k, thoroughness
        )
        sq_distances = (
            (points.dense[query_idx] - train_points.dense[train_idx]) ** 2
        ).sum(axis=1) + flag_distances
        order = np.lexsort((neighbor_ids[train_idx], np.sqrt(sq_distances), query_idx))
        order = order[
            np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k
        ]
        results.append(
            (batch_idx[query_idx[order]], train_idx[order], sq_distances[order])
        )
    query_idx, train_idx, sq_distances = map(np.concatenate, zip(*results))
    order = np.argsort(query_idx, kind="stable")
    return query_idx[order], train_idx[order], sq_distances[order]


def _candidates(
    points: _Points,
    limits: np.ndarray,
    train_points: _Points,
    boxes: Boxes,
    k: int,
    thoroughness: float,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return candidate (query, training row) index pairs and the Hamming distances between their flags.

    The candidates include each query's ``k`` nearest neighbors within its limit.
    """
    box_distances = boxes.squared_gaps(points.dense)
    scan_mask = np.zeros(len(boxes.sizes), bool)
    if (is_unbounded := np.isinf(limits)).any():
        scan_mask[_closest_boxes(boxes, box_distances[is_unbounded], k)] = True
        distances, _ = points.squared_distances(
            train_points[boxes.members_of(scan_mask)]
        )
        limits = np.minimum(limits, _kth_distance_limit(points.dense, distances, k))
    scan_mask |= (
        box_distances
        <= _shrink_search_limit(limits, box_distances.min(axis=1), thoroughness)[
            :, None
        ]
    ).any(axis=0)
    train_idx = boxes.members_of(scan_mask)
    distances, flag_distances = points.squared_distances(train_points[train_idx])
    within_limit = distances <= _add_rounding_tolerance(limits, points.dense)[:, None]
    if np.count_nonzero(within_limit) > 2 * k * len(limits):
        within_limit &= (
            distances <= _kth_distance_limit(points.dense, distances, k)[:, None]
        )
    query_idx, candidate_idx = np.divmod(np.flatnonzero(within_limit), len(train_idx))
    return query_idx, train_idx[candidate_idx], flag_distances[query_idx, candidate_idx]


def _closest_boxes(boxes: Boxes, box_distances: np.ndarray, k: int) -> np.ndarray:
    """Select each point's nearest box, plus enough boxes near the whole batch to give a useful initial limit."""
    order = np.argsort(box_distances.mean(axis=0))
    num_boxes = (
        np.searchsorted(np.cumsum(boxes.sizes[order]), 2 * k + 4 * _TRAIN_ROWS_PER_BOX)
        + 1
    )
    return np.union1d(order[:num_boxes], box_distances.argmin(axis=1))


def _kth_distance_limit(
    points: np.ndarray, distances: np.ndarray, k: int
) -> np.ndarray:
    return _add_rounding_tolerance(
        np.partition(distances, k - 1, axis=1)[:, k - 1], points
    )


def _add_rounding_tolerance(limits: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Widen the squared limits to allow for the rounding error of :func:`squared_distances` on these points."""
    return limits + _ROUNDING_TOLERANCE * (
        np.abs(limits) + ((points - points[0]) ** 2).sum(axis=1)
    )
