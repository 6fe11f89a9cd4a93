"""Base interface for fitted models."""

from abc import ABC, abstractmethod
from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame, SparkSession


class ModelFitError(Exception):
    """Raised when a model in a grid cannot be fitted. The grid records the reason and continues."""


class Model(ABC):
    """A fitted model that scores rows by their ``features`` vector. Higher scores indicate label 1."""

    @abstractmethod
    def with_score(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the score as column ``output_col``."""

    @classmethod
    def with_scores(cls, df: DataFrame, models: Mapping[str, "Model"]) -> DataFrame:
        """Add one score column per model. The models must have been fitted on the same training data."""
        for output_col, model in models.items():
            df = model.with_score(df, output_col)
        return df

    def importances(self, spark: SparkSession, width: int) -> np.ndarray | None:
        """Return the importance of each of the ``width`` features, on an arbitrary scale, or None if unsupported."""
        return None

    @abstractmethod
    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory."""

    @classmethod
    @abstractmethod
    def load(cls, spark: SparkSession, path: str) -> "Model":
        """Read a model written by :meth:`save`."""
