"""Multiply two blocks of a sparse incidence matrix within a single task."""

import numpy as np
import pyarrow as pa

from lapsecast.llm.batches import expand_ranges, sizes_to_offsets

# Approximate number of cells a dense product processes in the time it takes to accumulate one sparse entry pair.
_DENSE_SPEEDUP = 256
_MAX_DENSE_CELLS = 4_000_000


def overlap_counts(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Return the intersection size of each set in ``left`` with each set in ``right``.

    High-density columns are multiplied as dense panels; the rest are handled by enumerating their entry pairs.
    """
    encoded = pa.concat_arrays([left.flatten(), right.flatten()]).dictionary_encode()
    left_rows = left.value_parent_indices().to_numpy()
    right_rows = right.value_parent_indices().to_numpy()
    left_columns, right_columns = np.split(encoded.indices.to_numpy(), [len(left_rows)])
    right_sizes = np.bincount(right_columns, minlength=len(encoded.dictionary))
    pair_counts = (
        np.bincount(left_columns, minlength=len(encoded.dictionary)) * right_sizes
    )
    counts = np.zeros((len(left), len(right)), np.int64)

    is_dense = pair_counts * _DENSE_SPEEDUP > counts.size
    dense_indices = np.where(is_dense, np.cumsum(is_dense) - 1, -1)
    width = max(
        1, min(int(is_dense.sum()), _MAX_DENSE_CELLS // (len(left) + len(right)))
    )
    for start in range(0, int(is_dense.sum()), width):
        left_panel = _panel(
            left_rows, dense_indices[left_columns] - start, len(left), width
        )
        right_panel = _panel(
            right_rows, dense_indices[right_columns] - start, len(right), width
        )
        counts += (left_panel @ right_panel.T).astype(np.int64)

    sparse_entries = np.flatnonzero(((pair_counts > 0) & ~is_dense)[left_columns])
    if len(sparse_entries):
        right_postings = right_rows[np.argsort(right_columns)]
        columns = left_columns[sparse_entries]
        for entry_indices, posting_indices in expand_ranges(
            sizes_to_offsets(right_sizes)[columns], right_sizes[columns]
        ):
            np.add.at(
                counts.ravel(),
                left_rows[sparse_entries[entry_indices]] * len(right)
                + right_postings[posting_indices],
                1,
            )
    return counts


def least_connected(src: np.ndarray, dst: np.ndarray, num_nodes: int) -> np.ndarray:
    """Label each node with the smallest node id in its connected component, given edges from ``src`` to ``dst``."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        src, dst = roots[src], roots[dst]
        src, dst = src[src != dst], dst[src != dst]
    return roots


def _panel(
    rows: np.ndarray, columns: np.ndarray, height: int, width: int
) -> np.ndarray:
    panel = np.zeros((height, width), np.float32)
    in_bounds = (columns >= 0) & (columns < width)
    panel[rows[in_bounds], columns[in_bounds]] = 1
    return panel
