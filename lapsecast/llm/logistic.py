"""Newton-CG logistic regression on a sparse sample that fits in a single task's memory."""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np

_MAX_STEPS = 40
_CONVERGENCE_TOLERANCE = 1e-4
_LINE_SEARCH_STEPS = (0, 3, 1.5, *(2.0**exponent for exponent in range(2, -16, -1)))
# Conjugate gradient stops once the residual norm falls to this fraction of the gradient norm.
_CG_RELATIVE_TOLERANCE = 0.1
# Confidently classified rows contribute little to the Hessian, so the Newton step skips the rows that together
# account for this fraction of the curvature. The gradient still uses all rows, so the minimum is unchanged.
_CURVATURE_CUTOFF = 0.01
# The full Hessian diagonal is a poor preconditioner when features outnumber influential rows (Hsia et al., 2018).
_PRECONDITIONER_WEIGHT = 0.01


class SparseRows(NamedTuple):
    """A block of sparse matrix rows: entry counts per row (at least one), and column indices and values in row order."""

    sizes: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def where(self, row_mask: np.ndarray) -> "SparseRows":
        entry_mask = np.repeat(row_mask, self.sizes)
        return SparseRows(
            self.sizes[row_mask], self.columns[entry_mask], self.values[entry_mask]
        )


def fit_logistic(
    blocks: Sequence[SparseRows], labels: np.ndarray, width: int, cost: float
) -> np.ndarray:
    """Return the ``width`` weights that minimize ``cost`` times the total log loss plus half their squared L2 norm.

    ``blocks`` holds the feature matrix as row blocks. The first column is the intercept and is not regularized.
    Time and memory scale with the number of stored entries, regardless of the column count. The solver stops
    after at most 40 iterations, so it may not fully converge on thousands of correlated features.
    """
    penalty = np.append(1e-9, np.full(width - 1, 1 / cost))

    def objective(weights: np.ndarray, margins: np.ndarray) -> float:
        return (
            np.logaddexp(0, (1 - 2 * labels) * margins).sum() + penalty @ weights**2 / 2
        )

    weights, margins = np.zeros(width), np.zeros(len(labels))
    for _ in range(_MAX_STEPS):
        probabilities = (1 + np.tanh(margins / 2)) / 2
        gradient = penalty * weights + _weighted_column_sums(
            blocks, probabilities - labels, width
        )
        step = _newton_step(
            *_select_hessian_rows(blocks, probabilities * (1 - probabilities)),
            penalty,
            gradient
        )
        previous_loss, margin_step = objective(weights, margins), _sparse_matvec(
            blocks, step
        )
        candidates = (
            (weights - step_size * step, margins - step_size * margin_step)
            for step_size in _LINE_SEARCH_STEPS
        )
        weights, margins = min(candidates, key=lambda candidate: objective(*candidate))
        if previous_loss - objective(weights, margins) < _CONVERGENCE_TOLERANCE:
            break
    return weights


def _select_hessian_rows(
    blocks: Sequence[SparseRows], curvatures: np.ndarray
) -> tuple[Sequence[SparseRows], np.ndarray]:
    """Return the rows that dominate the Hessian, along with their curvatures.

    Filtering copies the data, so it is done only if it drops at least half of the rows.
    """
    sorted_curvatures = np.sort(curvatures)
    row_mask = (
        curvatures
        >= sorted_curvatures[
            np.searchsorted(
                np.cumsum(sorted_curvatures), _CURVATURE_CUTOFF * curvatures.sum()
            )
        ]
    )
    if row_mask.mean() > 0.5:
        return blocks, curvatures
    return [
        block.where(block_mask)
        for block, block_mask in _split_by_block(blocks, row_mask)
        if block_mask.any()
    ], curvatures[row_mask]


def _newton_step(
    blocks: Sequence[SparseRows],
    curvatures: np.ndarray,
    penalty: np.ndarray,
    gradient: np.ndarray,
) -> np.ndarray:
    def hessian_matvec(vector: np.ndarray) -> np.ndarray:
        return penalty * vector + _weighted_column_sums(
            blocks, curvatures * _sparse_matvec(blocks, vector), len(vector)
        )

    return _conjugate_gradient(
        hessian_matvec,
        penalty
        + _PRECONDITIONER_WEIGHT
        * _weighted_column_sums(blocks, curvatures, len(gradient), power=2),
        gradient,
    )


def _sparse_matvec(blocks: Sequence[SparseRows], weights: np.ndarray) -> np.ndarray:
    row_sums = (
        np.add.reduceat(weights.take(columns) * values, np.cumsum(sizes) - sizes)
        for sizes, columns, values in blocks
    )
    return np.concatenate(list(row_sums))


def _weighted_column_sums(
    blocks: Sequence[SparseRows], row_weights: np.ndarray, width: int, power: int = 1
) -> np.ndarray:
    weighted_blocks = _split_by_block(blocks, row_weights)
    return sum(
        np.bincount(columns, np.repeat(block_weights, sizes) * values**power, width)
        for (sizes, columns, values), block_weights in weighted_blocks
    )


def _split_by_block(
    blocks: Sequence[SparseRows], row_values: np.ndarray
) -> Iterator[tuple[SparseRows, np.ndarray]]:
    return zip(
        blocks,
        np.split(row_values, np.cumsum([len(block.sizes) for block in blocks])[:-1]),
    )


def _conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], diagonal: np.ndarray, rhs: np.ndarray
) -> np.ndarray:
    """Solve a positive definite linear system by conjugate gradient with a diagonal (Jacobi) preconditioner."""
    solution = np.zeros(len(rhs))
    residual = rhs
    direction = rhs / diagonal
    initial_sq_norm = sq_norm = residual @ direction
    for _ in range(len(rhs)):
        if sq_norm <= _CG_RELATIVE_TOLERANCE**2 * initial_sq_norm:
            break
        product = matvec(direction)
        step_size = sq_norm / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        previous_sq_norm = sq_norm
        sq_norm = residual @ (residual / diagonal)
        direction = residual / diagonal + sq_norm / previous_sq_norm * direction
    return solution
