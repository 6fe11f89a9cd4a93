"""Gradient boosting and AdaBoost models."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.ml.classification import GBTClassifier
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, array, col, exp, least, lit, when

from lapsecast.models.base import ModelFitError, Model
from lapsecast.models.bins import BinnedDataset
from lapsecast.models.boosted_blocks import boost_in_blocks
from lapsecast.models.forest_parts import SubForest, write_nodes
from lapsecast.models.forests import ForestModel
from lapsecast.models.grid import ModelSpec
from lapsecast.models.stumps import Stump, fit_weighted_stump
from lapsecast.models.trees import TreeModel
from lapsecast.models.vectors import TrainingSet
from lapsecast.sources import filesystem
from lapsecast.sources.workspace import new_scoped_temp_path

# Tolerance for treating a stump's weighted error as exactly 0 or 0.5.
_ERROR_TOLERANCE = 1e-10


class BoostedModel(ForestModel):
    """Persisted trees whose ``rate`` values sum to a margin, equal to half the log-odds of the positive class."""

    @classmethod
    def with_scores(
        cls, rows: DataFrame, models: Mapping[str, "BoostedModel"]
    ) -> DataFrame:
        odds_against = {
            output: exp(-2 * model.trees * col(output))
            for output, model in models.items()
        }
        return (
            super()
            .with_scores(rows, models)
            .withColumns(
                {output: 1 / (1 + odds) for output, odds in odds_against.items()}
            )
        )


def fit_gradient_boosting(
    train: TrainingSet, spec: ModelSpec, binned: BinnedDataset | None = None
) -> Model:
    """Fit gradient-boosted trees with log loss, using the ``binned`` dataset if given and MLlib otherwise."""
    if spec["learning_rate"] > 1:
        raise ModelFitError(
            f"a learning rate of {spec['learning_rate']} overshoots; boosting takes rates up to 1"
        )
    if binned:
        folder = new_scoped_temp_path(train.rows.sparkSession, "boosted")
        num_nodes = write_nodes(
            boost_in_blocks(train, binned, spec).coalesce(1), folder
        )
        return BoostedModel(
            [SubForest(folder, spec.trees, num_nodes, in_branches=True)],
            spec.trees,
            spec.depth_limit,
        )
    estimator = GBTClassifier(
        maxIter=spec["n_estimators"],
        maxDepth=spec.depth_limit,
        maxBins=spec["max_bins"],
        minInstancesPerNode=spec["min_samples_leaf"],
        stepSize=spec["learning_rate"],
        seed=spec["random_state"] or 0,
    )
    return TreeModel(estimator.fit(train.rows))


@dataclass(frozen=True)
class AdaBoostModel(Model):
    """Decision stumps with their weighted errors and vote weights. The score is the positive class's vote share."""

    stumps: Sequence[Stump] = ()
    errors: Sequence[float] = ()
    votes: Sequence[float] = ()

    def votes_for_one(self) -> Column:
        """Return the total vote weight of the stumps that predict the positive class for a row."""
        votes = (
            when(stump.score() > 0.5, vote).otherwise(0.0)
            for stump, vote in zip(self.stumps, self.votes)
        )
        return aggregate(
            array(lit(0.0), *votes), lit(0.0), lambda acc, vote: acc + vote
        )

    def with_score(self, rows: DataFrame, output: str) -> DataFrame:
        total = sum(self.votes)
        return rows.withColumn(
            output, least(self.votes_for_one() / total, lit(1.0)) if total else lit(0.5)
        )

    def importances(self, spark: SparkSession, width: int) -> np.ndarray:
        weighted_importances = (
            vote * stump.importances(spark, width)
            for stump, vote in zip(self.stumps, self.votes)
        )
        return sum(weighted_importances, np.zeros(width))

    def save(self, spark: SparkSession, path: str) -> None:
        filesystem.write_json(spark, f"{path}/stumps.json", asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "AdaBoostModel":
        payload = filesystem.read_json(spark, f"{path}/stumps.json")
        return cls(
            [Stump(**stump) for stump in payload["stumps"]],
            payload["errors"],
            payload["votes"],
        )


def fit_adaboost(train: TrainingSet, spec: ModelSpec) -> AdaBoostModel:
    """Fit discrete AdaBoost (Freund and Schapire, 1997) with exact stumps.

    Training stops early on a stump that is perfect or no better than chance. Sample weights are derived from the
    earlier stumps rather than stored, and each stump takes one pass over the data.
    """
    model = AdaBoostModel()
    label = col("label")
    log_scale = 0.0
    weight_totals = train.size, train.positives
    for _ in range(spec["n_estimators"]):
        incorrect_votes = F.abs(label * sum(model.votes) - model.votes_for_one())
        stump, left_weight = fit_weighted_stump(
            train, "gini", exp(incorrect_votes - log_scale), weight_totals
        )
        leaves = (left_weight, stump.left_rate), (
            weight_totals[0] - left_weight,
            stump.right_rate,
        )
        misclassified_weights = (
            sum(weight * min(rate, 1 - rate) for weight, rate in leaves),
            sum(weight * rate for weight, rate in leaves if rate <= 0.5),
        )

        error = misclassified_weights[0] / weight_totals[0]
        is_perfect = error < _ERROR_TOLERANCE
        is_chance_level = error > 0.5 - _ERROR_TOLERANCE
        vote = (
            0.0
            if is_chance_level
            else spec["learning_rate"]
            * math.log((1 - error) / max(error, _ERROR_TOLERANCE))
        )
        model = AdaBoostModel(
            [*model.stumps, stump], [*model.errors, error], [*model.votes, vote]
        )
        if is_perfect or is_chance_level:
            break
        normalizer = 1 + error * math.expm1(vote)
        weight_totals = tuple(
            (total + misclassified * math.expm1(vote)) / normalizer
            for total, misclassified in zip(weight_totals, misclassified_weights)
        )
        log_scale += math.log(normalizer)
    return model
