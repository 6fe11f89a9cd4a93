"""K-d trees and bounding boxes over a bounded number of points, used to prune distance searches."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# Bounding boxes cover only the axes with the widest spread; a subset of axes still gives valid lower bounds.
MAX_AXES = 16

_SPREAD_SAMPLE_SIZE = 48


@dataclass(frozen=True)
class KdTree:
    """A k-d tree stored in parallel arrays, with parents before children.

    ``left`` is the index of the left child, or -1 for a leaf. The right child is at ``left + 1``.
    """

    axes: np.ndarray
    left: np.ndarray
    split_axis: np.ndarray
    split_value: np.ndarray

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the leaf that contains each point."""
        points, nodes = points[:, self.axes], np.zeros(len(points), np.int64)
        while (active := np.flatnonzero(self.left[nodes] >= 0)).size:
            parents = nodes[active]
            nodes[active] = self.left[parents] + (
                points[active, self.split_axis[parents]] > self.split_value[parents]
            )
        return nodes

    def with_boxes(
        self, leaves: np.ndarray, leaf_low: np.ndarray, leaf_high: np.ndarray
    ) -> "BoxTree":
        """Return the tree with a bounding box for every node, computed bottom-up from the non-empty leaves."""
        low, high = (
            np.full((len(self.left), len(self.axes)), bound)
            for bound in (np.inf, -np.inf)
        )
        low[leaves], high[leaves] = leaf_low, leaf_high
        for node in np.flatnonzero(self.left >= 0)[::-1]:
            children = slice(self.left[node], self.left[node] + 2)
            low[node], high[node] = low[children].min(axis=0), high[children].max(
                axis=0
            )
        return BoxTree(**vars(self), low=low, high=high)


@dataclass(frozen=True)
class BoxTree(KdTree):
    """A k-d tree that stores the bounding box of the points under each node."""

    low: np.ndarray
    high: np.ndarray

    def squared_gaps(
        self, points: np.ndarray, nodes: np.ndarray | int = 0
    ) -> np.ndarray:
        """Return the squared distance from each point to its node's bounding box (the root's by default)."""
        projected = points[:, self.axes]
        return (
            (projected - np.clip(projected, self.low[nodes], self.high[nodes])) ** 2
        ).sum(axis=1)

    def leaves_within(
        self, points: np.ndarray, squared_radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return point indices in ascending order, paired with the leaves whose box is within the point's radius."""
        point_indices = np.arange(len(points))
        nodes = np.zeros(len(points), np.int64)
        matches = []
        while not matches or point_indices.size:
            in_radius = (
                self.squared_gaps(points[point_indices], nodes)
                <= squared_radii[point_indices]
            )
            is_internal = self.left[nodes] >= 0
            matches.append(
                (
                    point_indices[in_radius & ~is_internal],
                    nodes[in_radius & ~is_internal],
                )
            )
            children = self.left[nodes[in_radius & is_internal]]
            point_indices = np.tile(point_indices[in_radius & is_internal], 2)
            nodes = np.concatenate([children, children + 1])
        point_indices, leaves = map(np.concatenate, zip(*matches))
        order = np.argsort(point_indices, kind="stable")
        return point_indices[order], leaves[order]


@dataclass(frozen=True)
class Boxes:
    """Bounding boxes of nearby points, stored as corners (one row per axis) and concatenated point indices."""

    axes: np.ndarray
    low: np.ndarray
    high: np.ndarray
    members: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray

    @classmethod
    def around(cls, points: np.ndarray, max_box_size: int) -> "Boxes":
        """Group points into boxes of at most ``max_box_size`` points each."""
        tree, leaves = build_tree(points, max_box_size)
        members = np.concatenate(leaves)
        sizes = np.array([len(leaf) for leaf in leaves])
        starts = np.cumsum(sizes) - sizes
        by_axis = points[:, tree.axes].T.take(members, axis=1)
        corners = (
            reducer.reduceat(by_axis, starts, axis=1)
            for reducer in (np.minimum, np.maximum)
        )
        return cls(tree.axes, *corners, members, starts, sizes)

    def __iter__(self) -> Iterator[np.ndarray]:
        return iter(np.split(self.members, self.starts[1:]))

    def members_of(self, selection: np.ndarray) -> np.ndarray:
        """Return the point indices of the boxes selected by a boolean mask or an index array."""
        sizes = self.sizes[selection]
        return self.members[
            np.repeat(self.starts[selection] - np.cumsum(sizes) + sizes, sizes)
            + np.arange(sizes.sum())
        ]

    def squared_gaps(self, points: np.ndarray) -> np.ndarray:
        """Return the squared distance from each point to each box."""
        total = np.zeros((len(points), len(self.sizes)))
        for axis, low, high in zip(self.axes, self.low, self.high):
            values = points[:, axis, None]
            delta = np.minimum(np.maximum(values, low), high) - values
            total += delta * delta
        return total

    def squared_range(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on the squared distances between each box and the points."""
        low, high = (
            reducer(points[:, self.axes], axis=0)[:, None]
            for reducer in (np.min, np.max)
        )
        min_delta = np.maximum(np.maximum(low - self.high, self.low - high), 0)
        return (min_delta**2).sum(axis=0), (
            np.maximum(high - self.low, self.high - low) ** 2
        ).sum(axis=0)


def find_widest_axes(points: np.ndarray) -> np.ndarray:
    """Return the sorted indices of the :data:`MAX_AXES` axes with the largest standard deviation."""
    return np.sort(np.argsort(-points.std(axis=0))[:MAX_AXES])


def build_tree(
    points: np.ndarray, max_leaf_size: int
) -> tuple[KdTree, list[np.ndarray]]:
    """Build a k-d tree and return it with the point indices of each leaf.

    Nodes are split at the median of their widest axis until no leaf exceeds ``max_leaf_size``.
    """
    axes = find_widest_axes(points)
    points, groups, nodes, leaves = points[:, axes], [np.arange(len(points))], [], []
    for members in groups:
        if len(members) <= max_leaf_size:
            nodes.append((-1, 0, 0.0))
            leaves.append(members)
            continue
        axis = _estimate_widest_axis(points, members)
        values = points[members, axis]
        left_mask = _split_at_median(values)
        nodes.append((len(groups), axis, values[left_mask].max()))
        groups += [members[left_mask], members[~left_mask]]
    return KdTree(axes, *map(np.array, zip(*nodes))), leaves


def _estimate_widest_axis(points: np.ndarray, members: np.ndarray) -> int:
    """Estimate the widest axis from a sample's interquartile range, as long tails say little about a median split."""
    sample = np.sort(
        points[members[:: max(1, len(members) // _SPREAD_SAMPLE_SIZE)]], axis=0
    )
    iqr = sample[-1 - len(sample) // 4] - sample[len(sample) // 4]
    return int(np.argmax(iqr if iqr.any() else np.ptp(points[members], axis=0)))


def _split_at_median(values: np.ndarray) -> np.ndarray:
    """Return a mask of roughly the lower half of the values, keeping ties together unless all values are equal."""
    half = len(values) // 2
    median = np.partition(values, half)[half]
    num_below = np.count_nonzero(values < median)
    num_above = np.count_nonzero(values > median)
    if not num_below and not num_above:
        return np.arange(len(values)) < half
    return values < median if num_below >= num_above else values <= median


def squared_distances(points_a: np.ndarray, points_b: np.ndarray) -> np.ndarray:
    """Return pairwise squared distances between two small point sets, centred first to reduce rounding error."""
    origin = points_a[0]
    points_a = points_a - origin
    points_b = points_b - origin
    distances = (-2 * points_a) @ points_b.T
    distances += np.einsum("ij,ij->i", points_b, points_b)
    distances += np.einsum("ij,ij->i", points_a, points_a)[:, None]
    return distances
