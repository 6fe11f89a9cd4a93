"""A fitted model bundled with its spec and the feature encoder used in training."""

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from lapsecast.models.base import Model
from lapsecast.models.boosting import AdaBoostModel, BoostedModel
from lapsecast.models.forests import ForestModel
from lapsecast.models.grid import ModelSpec
from lapsecast.models.linear import LinearModel
from lapsecast.models.nearest import NeighborModel
from lapsecast.models.stumps import Stump
from lapsecast.models.trees import TreeModel
from lapsecast.models.vectors import FeatureEncoder
from lapsecast.sources import filesystem
from lapsecast.sources.outputs import new_version, require_current_version

_MODEL_TYPES = {
    model_cls.__name__: model_cls
    for model_cls in (
        LinearModel,
        Stump,
        TreeModel,
        ForestModel,
        BoostedModel,
        AdaBoostModel,
        NeighborModel,
    )
}


@dataclass(frozen=True)
class Classifier:
    """Scores any DataFrame that has the feature columns seen in training."""

    spec: ModelSpec
    encoder: FeatureEncoder
    model: Model

    def score(self, df: DataFrame) -> DataFrame:
        """Add a ``score`` column. Missing feature values are treated as 0."""
        return self.model.with_score(self.encoder.encode(df), "score").drop("features")

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the classifier to ``path``, replacing the previous version only after the write completes."""
        with new_version(spark, path) as folder:
            self.write(spark, folder)

    def write(self, spark: SparkSession, folder: str) -> None:
        """Write the classifier to a version directory that the caller has already opened."""
        metadata = {
            "type": type(self.model).__name__,
            "spec": asdict(self.spec),
            "encoder": asdict(self.encoder),
        }
        self.model.save(spark, f"{folder}/model")
        filesystem.write_json(spark, f"{folder}/classifier.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Classifier":
        """Load the latest classifier saved at ``path``."""
        folder = require_current_version(spark, path)
        metadata = filesystem.read_json(spark, f"{folder}/classifier.json")
        model = _MODEL_TYPES[metadata["type"]].load(spark, f"{folder}/model")
        return cls(
            ModelSpec(**metadata["spec"]), FeatureEncoder(**metadata["encoder"]), model
        )

    @staticmethod
    def load_encoder(spark: SparkSession, path: str) -> FeatureEncoder:
        """Load only the feature encoder of the latest classifier saved at ``path``."""
        metadata = filesystem.read_json(
            spark, f"{require_current_version(spark, path)}/classifier.json"
        )
        return FeatureEncoder(**metadata["encoder"])
