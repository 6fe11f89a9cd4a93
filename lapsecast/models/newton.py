"""Newton's method for fitting all linear models in a grid at once.

A first-order method needs a hundred or more passes over the data per model. With few features, a single pass can
also aggregate the Hessians of every model, so the whole grid takes fewer passes than one model otherwise would.
The executors aggregate over the rows, and the driver solves for the Newton steps.

Both losses have the form ``s * log(1 + exp((offset - margin) / s))``. Offset 0 with s = 1 gives the log loss.
Offset 1 gives a smoothed hinge loss, whose smoothing width s is reduced after each solve.
"""

import math
from collections.abc import Generator, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, spark_partition_id

from lapsecast.models.vectors import TrainingSet, extract_dense_columns, unwrap_vector
from lapsecast.sources.workspace import checkpointed, temporary_tables

# The Hessian is quadratic in the number of features; above this limit it costs more than the passes it saves.
MAX_WIDTH = 200

# The mean smoothed hinge loss exceeds the exact one by less than the final width.
_SMOOTHING_WIDTHS = (0.3, 0.1, 0.03, 0.01, 0.003, 0.001)
_TOLERANCE = 1e-9
_MIN_DAMPING = 1e-12
_FAN_IN = 8
# Partial sums up to this total size are reduced on the driver, which avoids shuffles on every pass.
_COLLECTED_BYTES = 4_000_000
_PARTITIONS_PER_TASK = 16
_CODEC = "zstd"
_SUMS_SCHEMA = "task int, sums binary"


class LossPoint(NamedTuple):
    """A point to evaluate: the intercept and standardized weights, plus the loss's offset and smoothing width."""

    weights: np.ndarray
    offset: float
    corner: float


@dataclass(frozen=True)
class Objective:
    """The regularized objective ``mean(loss) + l1 * sum(abs(w)) + l2 * sum(w ** 2) / 2``."""

    is_hinge: bool
    l1: float
    l2: float
    max_steps: int

    def penalty(self, weights: np.ndarray) -> float:
        return (
            self.l1 * np.abs(weights[1:]).sum()
            + self.l2 * weights[1:] @ weights[1:] / 2
        )


def minimize_objectives(
    train: TrainingSet, objectives: Sequence[Objective]
) -> list[np.ndarray]:
    """Return the optimal intercept and weights for each objective, in terms of the standardized features."""
    solvers = [_search(objective, train.width) for objective in objectives]
    trials = dict(enumerate(map(next, solvers)))
    solutions = {}
    with temporary_tables(train.rows.sparkSession):
        matrices = _materialize_input_matrices(train)
        while trials:
            for index, derivatives in zip(
                list(trials), _mean_derivatives(train, matrices, list(trials.values()))
            ):
                try:
                    trials[index] = solvers[index].send(derivatives)
                except StopIteration as stop:
                    solutions[index] = stop.value
                    del trials[index]
    return [solutions[index] for index in range(len(solvers))]


def tasks_per_pass(train: TrainingSet) -> int:
    """Return the task count per pass. Partitions are grouped because task startup takes longer than processing one."""
    cores = train.rows.sparkSession.sparkContext.defaultParallelism
    return max(cores, math.ceil(train.partitions / _PARTITIONS_PER_TASK))


def divide_by_std(values: np.ndarray, stds: np.ndarray) -> np.ndarray:
    """Divide values by each feature's standard deviation, returning 0 for constant features."""
    return values / np.where(stds > 0, stds, np.inf)


def _search(
    objective: Objective, width: int
) -> Generator[LossPoint, np.ndarray, np.ndarray]:
    """Yield one model's trial points and receive their derivatives. Rejected steps are retried with more damping."""
    weights = np.zeros(width + 1)
    num_steps = 0
    damping = 0.01
    for smoothing in _SMOOTHING_WIDTHS if objective.is_hinge else (1.0,):
        current_eval = yield (
            trial := LossPoint(weights, float(objective.is_hinge), smoothing)
        )
        tolerance = 1e-3 * smoothing if objective.is_hinge else _TOLERANCE
        while num_steps < objective.max_steps:
            gradient = current_eval[0, 1:]
            hessian = current_eval[1:, 1:]
            step = _step(
                objective, weights, gradient, hessian + damping * np.eye(width + 1)
            )
            penalty_decrease = objective.penalty(weights) - objective.penalty(
                weights + step
            )
            if (
                not (
                    predicted_decrease := penalty_decrease
                    - gradient @ step
                    - step @ hessian @ step / 2
                )
                > tolerance
            ):
                break
            trial_eval = yield trial._replace(weights=weights + step)
            gain_ratio = (
                penalty_decrease + current_eval[0, 0] - trial_eval[0, 0]
            ) / predicted_decrease
            if gain_ratio > 0:
                weights = weights + step
                current_eval = trial_eval
                num_steps = num_steps + 1
            if gain_ratio > 0.6:
                damping = max(damping / 5, _MIN_DAMPING)
            elif gain_ratio < 0.2:
                damping = 4 * (damping + step @ hessian @ step / (step @ step))
    return weights


def _step(
    objective: Objective, weights: np.ndarray, gradient: np.ndarray, hessian: np.ndarray
) -> np.ndarray:
    """Return the step that minimizes the quadratic approximation of the loss plus the penalty."""
    is_penalized = np.arange(len(weights)) > 0
    matrix = hessian + objective.l2 * np.diag(is_penalized)
    rhs = hessian @ weights - gradient
    if not objective.l1:
        return np.linalg.solve(matrix, rhs) - weights

    # Active-set method (Osborne, Presnell and Turlach, 2000): solve for the nonzero weights with their signs fixed.
    # Drop the first weight to cross zero; if none does, add the inactive weight with the largest absolute residual.
    point = weights.copy()
    signs = np.sign(weights) * is_penalized
    for _ in range(20 * len(weights)):
        active = (signs != 0) | ~is_penalized
        target = np.zeros(len(weights))
        target[active] = np.linalg.solve(
            matrix[np.ix_(active, active)], (rhs - objective.l1 * signs)[active]
        )
        if len(crossing := np.flatnonzero(target * signs < 0)):
            step_sizes = point[crossing] / (point - target)[crossing]
            point += step_sizes.min() * (target - point)
            point[crossing[step_sizes.argmin()]] = signs[
                crossing[step_sizes.argmin()]
            ] = 0
            continue
        point = target
        residual = np.where(active, 0, rhs - matrix @ target)
        if abs(residual[max_index := np.abs(residual).argmax()]) <= objective.l1 * (
            1 + 1e-6
        ):
            break
        signs[max_index] = np.sign(residual[max_index])
    return point - weights


def _loss_derivatives(signed_inputs: np.ndarray, trial: LossPoint) -> np.ndarray:
    """Return a matrix with a batch's total loss at ``[0, 0]``, gradient at ``[0, 1:]`` and Hessian at ``[1:, 1:]``."""
    slack = (trial.offset - signed_inputs @ trial.weights) / trial.corner
    slopes = (slack > 0).astype(float)
    losses = np.maximum(slack, 0)
    # Far from the hinge point the loss is linear to machine precision. This covers most rows at small smoothing widths.
    near = np.flatnonzero(np.abs(slack) < 40)
    slopes[near], losses[near] = (1 + np.tanh(slack[near] / 2)) / 2, np.logaddexp(
        0, slack[near]
    )
    near = near[np.abs(slack[near]) < 30]
    sums = np.zeros((len(trial.weights) + 1,) * 2)
    weighted_inputs = signed_inputs.take(near, axis=0)
    weighted_inputs *= np.sqrt(slopes[near] * (1 - slopes[near]) / trial.corner)[
        :, None
    ]
    sums[0, 0], sums[0, 1:] = trial.corner * losses.sum(), -slopes @ signed_inputs
    sums[1:, 1:] = weighted_inputs.T @ weighted_inputs
    return sums


def _materialize_input_matrices(train: TrainingSet) -> DataFrame:
    """Checkpoint the label-signed, standardized features as compressed matrices to avoid recomputing them each pass."""
    (means, stds), width = train.moments, train.width

    def compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            inputs = divide_by_std(
                extract_dense_columns(batch["vector"], np.arange(width)) - means, stds
            )
            matrix = np.column_stack([np.ones(len(batch)), inputs]) * (
                2 * batch["label"].to_numpy()[:, None] - 1
            )
            compressed = pa.compress(matrix.tobytes(), _CODEC, asbytes=True)
            yield pa.record_batch(
                {
                    "task": batch["task"][:1],
                    "bytes": [matrix.nbytes],
                    "packed": [compressed],
                }
            )

    df = train.rows.select(spark_partition_id().alias("task"), "label", unwrap_vector())
    matrices = checkpointed(
        df.mapInArrow(compress_batches, "task int, bytes bigint, packed binary")
    )
    return matrices.coalesce(tasks_per_pass(train))


def _mean_derivatives(
    train: TrainingSet, matrices: DataFrame, trials: Sequence[LossPoint]
) -> np.ndarray:
    """Compute each trial's mean loss, gradient and Hessian in one pass.

    Partition sums are tree-aggregated in a fixed order, so results are bitwise reproducible.
    """
    width = train.width

    def sum_partitions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for task, records in groupby(
            (record for batch in batches for record in batch.to_pylist()),
            itemgetter("task"),
        ):
            sums = 0
            for record in records:
                signed = np.frombuffer(
                    pa.decompress(record["packed"], record["bytes"], _CODEC)
                ).reshape(-1, width + 1)
                sums = sums + np.array(
                    [_loss_derivatives(signed, trial) for trial in trials]
                )
            yield pa.record_batch(
                {"task": pa.array([task], pa.int32()), "sums": [sums.tobytes()]}
            )

    def merge_sums(parts: pa.Table) -> pa.Table:
        return pa.table(
            {"task": parts["parent"][:1], "sums": [_tree_sum(parts).tobytes()]}
        )

    sums_df = matrices.mapInArrow(sum_partitions, _SUMS_SCHEMA)
    num_tasks = train.partitions
    while (
        num_tasks > _FAN_IN
        and 8 * num_tasks * len(trials) * (width + 2) ** 2 > _COLLECTED_BYTES
    ):
        by_parent = sums_df.withColumn(
            "parent", floor(col("task") / _FAN_IN).cast("int")
        ).groupBy("parent")
        sums_df = by_parent.applyInArrow(merge_sums, _SUMS_SCHEMA)
        num_tasks = math.ceil(num_tasks / _FAN_IN)
    return (
        _tree_sum(sums_df.toArrow()).reshape(len(trials), width + 2, width + 2)
        / train.size
    )


def _tree_sum(parts: pa.Table) -> np.ndarray:
    """Tree-reduce partial sums, adding them in the same order on the driver as on the executors."""
    sums = {
        part["task"]: np.frombuffer(part["sums"])
        for part in parts.sort_by("task").to_pylist()
    }
    while len(sums) > 1:
        sums = {
            parent: sum(map(sums.get, tasks))
            for parent, tasks in groupby(sums, lambda task: task // _FAN_IN)
        }
    return sum(sums.values())
