"""Minimum covariance determinant (MCD) estimates for any number of groups of any size.

The MCD of a group is the mean and covariance of its most tightly clustered fraction of points, which makes it
robust to outliers. It is computed with concentration steps (Rousseeuw and Van Driessen, 1999): select the
points nearest to the current estimate, refit on them, and repeat while the determinant decreases.
The identity matrix is added to every covariance, as in the regularised MCD (Boudt et al., 2020), so points should
be scaled to units of the smallest meaningful standard deviation; near-constant coordinates are then harmless.

Each step is a single pass over the points, covering all groups and starts. Tasks compute partial moment sums in
narrow distance bins (shells); Spark merges them and selects shells by increasing distance, giving the last one a
fractional weight. There is no sampling, and no task needs more of a group than a block of points or its shells.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    arrow_udf,
    ceil,
    col,
    collect_list,
    flatten,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    posexplode,
    struct,
    transform,
    xxhash64,
)

from lapsecast.llm.batches import to_list_array
from lapsecast.operators.cogroups import to_matrix
from lapsecast.operators.joins import lookup_join, salted_lookup_join, union_by_name
from lapsecast.sources.workspace import materialize, temporary_tables

BLOCK_POINTS = 4096

# Shells are log-spaced: each spans about 1 percent of (1 + squared distance).
_SHELLS_PER_DOUBLING = 64
_OUTERMOST_SHELL = 32 * _SHELLS_PER_DOUBLING
# The reweighted estimate uses all points within this chi-square quantile of the raw estimate.
_REWEIGHTING_QUANTILE = 0.975
_FIT_KEYS = ["group", "start"]


@dataclass(frozen=True)
class RobustCovariance:
    """MCD estimator for ``width``-dimensional points, of which at least the fraction ``support`` are inliers.

    The search is initialised from the empirical covariance and from unit covariances centered on ``random_starts``
    points chosen by hash. A start has converged once a step lowers its log-determinant by less than ``tolerance``.
    """

    width: int
    support: float = 0.75
    random_starts: int = 3
    tolerance: float = 0.01
    block_points: int = BLOCK_POINTS

    def __post_init__(self) -> None:
        if not 0.5 <= self.support < 1 or self.tolerance <= 0:
            raise ValueError(
                "the support is at least one half and less than 1, and the tolerance is positive"
            )

    def fit(self, points: DataFrame) -> DataFrame:
        """Return ``points``, ``center``, ``spread`` and ``whitening`` per ``group``. Each ``point`` must be finite.

        These are the reweighted estimates; ``raw_log_det`` is the smallest log-determinant found by the search.
        ``spread`` holds the standard deviations, and ``whitening`` is used by :meth:`squared_distance`.
        """
        with temporary_tables(points.sparkSession) as keep:
            groups = materialize(self._starts(points))
            with_counts = salted_lookup_join(
                points, groups.select("group", "points"), ["group"], ["point"], "inner"
            )
            block_id = pmod(
                xxhash64("point"), ceil(col("points") / self.block_points)
            ).alias("block")
            blocks = materialize(
                with_counts.groupBy("group", block_id).agg(
                    flatten(collect_list("point")).alias("values")
                )
            )

            starts = groups.select(
                "group", posexplode("starts").alias("start", "moments")
            )
            best_fit = F.min(
                struct(F.round("log_det", 9), "start", "moments", "log_det")
            ).alias("best")
            raw_estimates = (
                self._concentrate(blocks, starts).groupBy("group").agg(best_fit)
            )
            raw_estimates = materialize(
                raw_estimates.select(
                    "group", "best.start", "best.moments", "best.log_det"
                )
            )
            return keep(
                self._reweight(blocks, raw_estimates).join(
                    groups.select("group", "points"), "group"
                )
            )

    def squared_distance(self, point: Column) -> Column:
        """Return the squared Mahalanobis distance of ``point``. The row must include its group's estimate columns."""
        centered = [point[i] - col("center")[i] for i in range(self.width)]
        whitened = (
            sum(
                col("whitening")[row * self.width + i] * centered[i]
                for i in range(row + 1)
            )
            for row in range(self.width)
        )
        return sum(F.pow(value, 2) for value in whitened)

    def _starts(self, points: DataFrame) -> DataFrame:
        def compute_moments(point: Column) -> list[Column]:
            terms = [lit(1.0), *(point[i] for i in range(self.width))]
            return [
                terms[row] * terms[column]
                for row, column in zip(*_moment_indices(self.width))
            ]

        seed_points = array(
            *(
                min_by("point", xxhash64(lit(seed), "point"))
                for seed in range(self.random_starts)
            )
        )
        moment_sums = array(*map(F.sum, compute_moments(col("point"))))
        groups = points.groupBy("group").agg(
            F.count("*"), moment_sums, seed_points.cast("array<array<double>>")
        )
        starts = array_prepend(
            transform("picks", lambda point: array(*compute_moments(point))),
            col("totals"),
        )
        return groups.toDF("group", "points", "totals", "picks").select(
            "group", "points", starts.alias("starts")
        )

    def _concentrate(self, blocks: DataFrame, starts: DataFrame) -> DataFrame:
        """Iterate each start to convergence, which is guaranteed as determinants decrease and are never below 1."""
        width = self.width

        @arrow_udf("double")
        def log_determinant(moments: pa.Array) -> pa.Array:
            return pa.array(
                np.linalg.slogdet(
                    _estimate_mean_covariance(moments, width)[1]
                ).logabsdet
            )

        count = col("m0")
        fit_window = Window.partitionBy(*_FIT_KEYS)
        remaining = ceil(self.support * F.sum(count).over(fit_window)) - (
            F.sum(count).over(fit_window.orderBy("shell")) - count
        )
        shell_weight = greatest(lit(0.0), least(lit(1.0), remaining / count))
        is_improving = col("log_det") < col("earlier_log_det") - self.tolerance

        active = starts.withColumn("log_det", lit(math.inf))
        converged = []
        while not converged or not active.isEmpty():
            support_moments = _sum_weighted_moments(
                _aggregate_shell_moments(blocks, active, width), shell_weight, width
            )
            estimates = materialize(
                support_moments.withColumn("log_det", log_determinant("moments"))
            )
            active = estimates.where(is_improving)
            converged.append(estimates.where(~is_improving))
        return union_by_name(converged)

    def _reweight(self, blocks: DataFrame, raw_estimates: DataFrame) -> DataFrame:
        width = self.width
        consistency_factor = self._consistency(_REWEIGHTING_QUANTILE)

        @arrow_udf(
            "center array<double>, spread array<double>, whitening array<double>"
        )
        def compute_estimate(moments: pa.Array) -> pa.Array:
            centers, covariances = _estimate_mean_covariance(
                moments, width, consistency_factor
            )
            fields = (
                centers,
                np.sqrt(np.diagonal(covariances, axis1=1, axis2=2)),
                _whitening_matrices(covariances),
            )
            list_arrays = [
                to_list_array(
                    field.ravel(), np.full(len(field), math.prod(field.shape[1:]))
                )
                for field in fields
            ]
            return pa.StructArray.from_arrays(
                list_arrays, ["center", "spread", "whitening"]
            )

        max_shell = int(
            _shell_index(np.array(chi_square_quantile(_REWEIGHTING_QUANTILE, width)))
        )
        shells = _aggregate_shell_moments(
            blocks, raw_estimates, width, self._consistency(self.support)
        ).where(col("shell") <= max_shell)
        estimates = _sum_weighted_moments(shells, lit(1.0), width).withColumn(
            "estimate", compute_estimate("moments")
        )
        return estimates.select(
            "group", "estimate.*", col("earlier_log_det").alias("raw_log_det")
        )

    def _consistency(self, fraction: float) -> float:
        """Return the consistency factor: the ratio of a normal's covariance to that of its central ``fraction``."""
        return fraction / chi_square_cdf(
            chi_square_quantile(fraction, self.width), self.width + 2
        )


def chi_square_cdf(value: float, dof: int) -> float:
    """Evaluate the chi-square CDF with ``dof`` degrees of freedom at a positive value."""
    half, is_odd = value / 2, dof % 2
    powers = (i + is_odd / 2 for i in range(dof // 2))
    terms = (
        math.exp(power * math.log(half) - half - math.lgamma(power + 1))
        for power in powers
    )
    return (math.erf(math.sqrt(half)) if is_odd else 1.0) - sum(terms)


def chi_square_quantile(probability: float, dof: int) -> float:
    """Invert :func:`chi_square_cdf` by bisection."""
    low, high = 0.0, 100.0 + 10 * dof
    while high - low > 1e-10:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_square_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


def _aggregate_shell_moments(
    blocks: DataFrame, estimates: DataFrame, width: int, consistency_factor: float = 1.0
) -> DataFrame:
    """Sum the moments of the points in each distance ``shell`` around each estimate."""
    fit_columns = [*_FIT_KEYS, "log_det"]
    moment_columns = _moment_names(width)

    def aggregate_block(
        block: pa.ListScalar, center: np.ndarray, whitening: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        points = block.values.to_numpy().reshape(-1, width)
        squared_distances = (((points - center) @ whitening.T) ** 2).sum(axis=1)
        shells, shell_indices = np.unique(
            _shell_index(squared_distances), return_inverse=True
        )
        terms = np.vstack([np.ones(len(points)), points.T])
        return shells, np.array(
            [
                np.bincount(shell_indices, terms[i] * terms[j])
                for i, j in zip(*_moment_indices(width))
            ]
        )

    def sum_by_shell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            centers, covariances = _estimate_mean_covariance(
                batch["moments"], width, consistency_factor
            )
            shells, sums = zip(
                *map(
                    aggregate_block,
                    batch["values"],
                    centers,
                    _whitening_matrices(covariances),
                )
            )
            fit_rows = batch.select(fit_columns).take(
                np.repeat(np.arange(len(batch)), list(map(len, shells)))
            )
            yield pa.record_batch(
                [*fit_rows.columns, np.concatenate(shells), *np.hstack(sums)],
                [*fit_columns, "shell", *moment_columns],
            )

    joined = lookup_join(blocks, estimates, ["group"], "inner").select(
        *fit_columns, "moments", "values"
    )
    ddl_fields = (
        joined.select(*fit_columns).schema.toNullable().toDDL(),
        "shell bigint",
        *(f"{name} double" for name in moment_columns),
    )
    partial_sums = joined.mapInArrow(sum_by_shell, ", ".join(ddl_fields))
    return partial_sums.groupBy(*fit_columns, "shell").agg(
        *(F.sum(name).alias(name) for name in moment_columns)
    )


def _sum_weighted_moments(shells: DataFrame, weight: Column, width: int) -> DataFrame:
    moments = array(
        *(F.sum(col("share") * col(name)) for name in _moment_names(width))
    ).alias("moments")
    return (
        shells.withColumn("share", weight)
        .groupBy(*_FIT_KEYS, col("log_det").alias("earlier_log_det"))
        .agg(moments)
    )


def _moment_indices(width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return indices for the pairwise products of (1, x1, x2, ...): the count, the sums, then the second moments."""
    return np.triu_indices(width + 1)


def _moment_names(width: int) -> list[str]:
    return [f"m{i}" for i in range(len(_moment_indices(width)[0]))]


def _estimate_mean_covariance(
    moments: pa.Array, width: int, consistency_factor: float = 1.0
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the mean and regularised covariance from each row of summed moments."""
    rows, columns = _moment_indices(width)
    sums = to_matrix(moments, len(rows))
    products = np.empty((len(moments), width + 1, width + 1))
    products[:, rows, columns] = products[:, columns, rows] = sums / sums[:, :1]
    centers = products[:, 0, 1:]
    covariances = products[:, 1:, 1:] - centers[:, :, None] * centers[:, None, :]
    return centers, consistency_factor * covariances + np.eye(width)


def _whitening_matrices(covariances: np.ndarray) -> np.ndarray:
    return np.linalg.inv(np.linalg.cholesky(covariances))


def _shell_index(squared_distances: np.ndarray) -> np.ndarray:
    return np.minimum(
        _SHELLS_PER_DOUBLING * np.log2(1 + squared_distances), _OUTERMOST_SHELL
    ).astype(np.int64)
