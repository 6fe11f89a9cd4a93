"""Decision trees and sub-forests trained with MLlib.

Gini trees are fitted as regression trees: for a binary label, the variance is half the Gini impurity
and a leaf's mean is its fraction of positives. Entropy trees use MLlib's classification trees.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.ml.wrapper import JavaPredictionModel
from pyspark.sql import DataFrame, SparkSession

from lapsecast.models.base import ModelFitError, Model
from lapsecast.models.grid import MAX_FEATURES_RULES, ModelSpec
from lapsecast.models.stumps import fit_stump
from lapsecast.models.vectors import TrainingSet

# Driver heap usage per estimated tree node during training.
BYTES_PER_NODE = 400
# Spark releases whose internal tree learner is known to accept the arguments passed by _fit_unpruned.
UNPRUNED_RELEASES = ("4.1.",)


@dataclass(frozen=True)
class TreeModel(Model):
    """Wrapper for an MLlib tree model that scores rows by the predicted probability of the positive class."""

    fitted: JavaPredictionModel

    def with_score(self, rows: DataFrame, output: str) -> DataFrame:
        model = self.fitted
        if not model.hasParam("probabilityCol"):
            return model.transform(rows, {model.predictionCol: output})
        output_params = {
            model.probabilityCol: output,
            model.rawPredictionCol: "",
            model.predictionCol: "",
        }
        return model.transform(rows, output_params).withColumn(
            output, vector_to_array(output)[1]
        )

    def importances(self, spark: SparkSession, width: int) -> np.ndarray:
        return self.fitted.featureImportances.toArray()

    def save(self, spark: SparkSession, path: str) -> None:
        PipelineModel([self.fitted]).write().session(spark).save(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TreeModel":
        return cls(*PipelineModel.read().session(spark).load(path).stages)


def is_plain_stump(spec: ModelSpec) -> bool:
    """Return whether the model is a single split over all features, which can be fitted from value counts alone."""
    return (
        spec.family == "tree" and spec.depth_limit == 1 and spec["max_features"] is None
    )


def fit_tree(
    train: TrainingSet, spec: ModelSpec, counts: DataFrame | None = None
) -> Model:
    """Fit a single tree. Stumps use exact splits, reusing ``counts`` if given; deeper trees split on quantiles."""
    uses_all_features = (
        resolve_max_features(spec["max_features"], train.width) == train.width
    )
    if not train.has_both_classes or (spec.depth_limit == 1 and uses_all_features):
        return fit_stump(train, spec["criterion"], counts)
    return TreeModel(grow_trees(train, spec))


def check_tree_trainable(train: TrainingSet, spec: ModelSpec) -> str | None:
    """Return the reason :func:`grow_trees` would reject the spec, or None if it is supported."""
    version = train.rows.sparkSession.version
    if spec["criterion"] == "entropy" and not version.startswith(UNPRUNED_RELEASES):
        return f"entropy trees other than single stumps are not supported on Spark {version}"
    return None


def grow_trees(train: TrainingSet, spec: ModelSpec) -> JavaPredictionModel:
    """Run one MLlib fit: a single tree on all rows, or ``n_estimators`` trees, each on a bootstrap sample."""
    if reason := check_tree_trainable(train, spec):
        raise ModelFitError(reason)
    estimator = (
        RandomForestRegressor()
        if spec["criterion"] == "gini"
        else RandomForestClassifier(impurity="entropy")
    )
    estimator.setParams(
        numTrees=spec.trees,
        bootstrap=spec.family != "tree",
        subsamplingRate=spec.parameters.get("max_samples", 1.0),
        featureSubsetStrategy=str(
            resolve_max_features(spec["max_features"], train.width)
        ),
        maxDepth=spec.depth_limit,
        maxBins=spec["max_bins"],
        minInstancesPerNode=spec["min_samples_leaf"],
        seed=spec["random_state"] or 0,
        # Cache node IDs to avoid serializing all partially built trees with the tasks at every level.
        cacheNodeIds=spec.depth_limit > 1,
    )
    return (
        estimator.fit(train.rows)
        if spec["criterion"] == "gini"
        else _fit_unpruned(estimator, train)
    )


def estimate_node_count(train: TrainingSet, spec: ModelSpec) -> int:
    """Return a high estimate of nodes per tree: two per minority-class row, capped by depth and leaf size."""
    minority_count = min(
        train.positives, train.size - train.positives
    ) * spec.parameters.get("max_samples", 1.0)
    return min(
        2 ** (spec.depth_limit + 1),
        2 * int(min(minority_count, train.size / spec["min_samples_leaf"])) + 1,
    )


def driver_bytes(train: TrainingSet, spec: ModelSpec) -> int:
    """Estimate the driver heap used by the trees of one MLlib fit, in bytes."""
    return (
        spec.trees * estimate_node_count(train, spec) * BYTES_PER_NODE
        if spec.depth_limit
        else 0
    )


def _fit_unpruned(
    estimator: RandomForestClassifier, train: TrainingSet
) -> RandomForestClassificationModel:
    """Fit like ``estimator.fit``, but without pruning sibling leaves that predict the same class.

    When positives are rare, nearly all leaves predict 0, and pruning them would flatten the scores. MLlib's
    internal learner has a pruning flag that the Spark 4.1 estimators do not expose, so it is called directly.
    """
    jvm = train.rows.sparkSession._jvm
    jdf = train.rows._jdf
    java_estimator = estimator._to_java()
    ml = jvm.org.apache.spark.ml
    option = jvm.scala.Option.apply
    categorical_features = ml.util.MetadataUtils.getCategoricalFeatures(
        jdf.schema().apply("features")
    )
    classification = jvm.org.apache.spark.mllib.tree.configuration.Algo.Classification()
    strategy = java_estimator.getOldStrategy(
        categorical_features, 2, classification, java_estimator.getOldImpurity()
    )
    strategy.setBootstrap(java_estimator.getBootstrap())
    dataset_utils = getattr(getattr(ml.util, "DatasetUtils$"), "MODULE$")
    instances = dataset_utils.extractInstances(java_estimator, jdf, option(2))
    prune = False
    forest_args = (
        java_estimator.getNumTrees(),
        java_estimator.getFeatureSubsetStrategy(),
        java_estimator.getSeed(),
    )
    trees = ml.tree.impl.RandomForest.run(
        instances, strategy, *forest_args, option(None), prune, option(None)
    )
    typed_trees = jvm.java.lang.reflect.Array.newInstance(
        trees[0].getClass(), len(trees)
    )
    jvm.System.arraycopy(trees, 0, typed_trees, 0, len(trees))
    model = ml.classification.RandomForestClassificationModel(
        estimator.uid, typed_trees, train.width, 2
    )
    return RandomForestClassificationModel._from_java(
        java_estimator.copyValues(model, ml.param.ParamMap())
    )


def resolve_max_features(max_features: str | float | None, width: int) -> int:
    """Resolve ``max_features`` to a feature count. Accepts None (all), a count, a fraction or a rule name."""
    if max_features is None or isinstance(max_features, int):
        return min(max_features or width, width)
    return max(
        1,
        int(
            MAX_FEATURES_RULES[max_features](width)
            if isinstance(max_features, str)
            else max_features * width
        ),
    )
