"""Logistic regression and linear support vector machines.

Both minimize C times the total loss plus a regularization penalty on the weights of the standardized features.
``ddof`` selects the sample (1) or population (0) standard deviation for standardization.
The intercept is not regularized, and the fitted weights are on the original feature scale.
"""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.ml.classification import LinearSVC, LogisticRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import aggregate, exp, lit

from lapsecast.models import newton
from lapsecast.models.base import ModelFitError, Model
from lapsecast.models.grid import ModelSpec
from lapsecast.models.vectors import TrainingSet, vector_entries
from lapsecast.sources import filesystem


@dataclass(frozen=True)
class LinearModel(Model):
    """Scores rows by the signed margin, or by its sigmoid if ``gives_probability`` is set.

    ``standard_weights`` are the standardized coefficients, which are comparable across features.
    """

    weights: list[float]
    intercept: float
    gives_probability: bool
    standard_weights: list[float] | None = None

    def with_score(self, df: DataFrame, output_col: str) -> DataFrame:
        weights = lit(np.array(self.weights))
        margin = aggregate(
            vector_entries(),
            lit(self.intercept),
            lambda acc, entry: acc + entry.value * weights[entry.position],
        )
        return df.withColumn(
            output_col, 1 / (1 + exp(-margin)) if self.gives_probability else margin
        )

    def importances(self, spark: SparkSession, width: int) -> np.ndarray | None:
        return self.standard_weights and np.abs(self.standard_weights)

    def save(self, spark: SparkSession, path: str) -> None:
        filesystem.write_json(spark, f"{path}/weights.json", asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearModel":
        return cls(**filesystem.read_json(spark, f"{path}/weights.json"))


def can_share_passes(train: TrainingSet, spec: ModelSpec) -> bool:
    """Return whether the model can be fitted by :func:`fit_together`."""
    return train.width <= newton.MAX_WIDTH and _is_supported(spec)


def fit_together(
    train: TrainingSet, specs: Sequence[ModelSpec]
) -> dict[str, LinearModel]:
    """Fit independent linear models using shared passes over the data, and return them keyed by name."""
    (means, stds), models = train.moments, {}
    for spec, solution in zip(
        specs,
        newton.minimize_objectives(
            train, [_build_objective(train, spec) for spec in specs]
        ),
    ):
        weights = newton.divide_by_std(solution[1:], stds)
        models[spec.name] = _build_model(
            train, spec, weights, solution[0] - weights @ means
        )
    return models


def fit_linear(
    train: TrainingSet, spec: ModelSpec, fitted: Mapping[str, LinearModel] | None = None
) -> LinearModel:
    """Return the model from ``fitted`` if given, or fit it with MLlib, which handles any number of sparse features."""
    if fitted:
        return fitted[spec.name]
    if not _is_supported(spec):
        raise ModelFitError(
            "support vector machines take only the plain hinge loss and the l2 penalty"
        )
    objective = _build_objective(train, spec)
    estimator = (
        LinearSVC()
        if objective.is_hinge
        else LogisticRegression(elasticNetParam=float(objective.l1 > 0))
    )
    train_df = train.rows.coalesce(newton.tasks_per_pass(train))
    mllib_model = (
        estimator.setRegParam(objective.l1 + objective.l2)
        .setMaxIter(objective.max_steps)
        .fit(train_df)
    )
    return _build_model(
        train, spec, mllib_model.coefficients.toArray(), mllib_model.intercept
    )


def _is_supported(spec: ModelSpec) -> bool:
    return spec.family == "logistic" or (spec["loss"], spec["penalty"]) == (
        "hinge",
        "l2",
    )


def _ddof_scale_factor(train: TrainingSet, spec: ModelSpec) -> float:
    return ((train.size - 1) / (train.size - spec["ddof"])) ** 0.5


def _build_objective(train: TrainingSet, spec: ModelSpec) -> newton.Objective:
    # C scales the total loss, but the solvers use the mean loss. They also always use the sample standard deviation.
    reg_param = 1 / (spec["C"] * train.size)
    scale = _ddof_scale_factor(train, spec)
    l1, l2 = (
        (reg_param * scale, 0.0)
        if spec["penalty"] == "l1"
        else (0.0, reg_param * scale**2)
    )
    return newton.Objective(spec.family == "svm", l1, l2, spec["max_iter"])


def _build_model(
    train: TrainingSet, spec: ModelSpec, weights: np.ndarray, intercept: float
) -> LinearModel:
    standard_weights = weights * train.moments[1] * _ddof_scale_factor(train, spec)
    return LinearModel(
        weights.tolist(),
        float(intercept),
        spec.family == "logistic",
        standard_weights.tolist(),
    )
