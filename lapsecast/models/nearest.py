"""k-nearest neighbors classification."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_prepend,
    array_remove,
    array_size,
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    struct,
    try_divide,
)

from lapsecast.models.base import Model
from lapsecast.models.grid import ModelSpec
from lapsecast.models.vectors import TrainingSet, split_numeric_and_flags, row_key
from lapsecast.operators.neighbors import nearest_neighbors
from lapsecast.sources import filesystem
from lapsecast.sources.workspace import materialize


def neighbor_vote(neighbors: Column, weights: str = "uniform") -> Column:
    """Return the fraction of neighbors with label 1.

    With ``distance`` weights, votes are weighted by inverse distance; if there are exact matches, only they count.
    """

    def positive_rate(candidates: Column) -> Column:
        return try_divide(
            array_size(array_remove(candidates.neighbor_label, 0)),
            array_size(candidates),
        )

    def inverse_distance_sum(term: Callable[[Column], Column]) -> Column:
        return aggregate(
            neighbors, lit(0.0), lambda acc, x: acc + try_divide(term(x), x.distance)
        )

    if weights == "uniform":
        return positive_rate(neighbors)
    weighted_rate = try_divide(
        inverse_distance_sum(lambda x: x.neighbor_label),
        inverse_distance_sum(lambda x: lit(1)),
    )
    return coalesce(
        positive_rate(F.filter(neighbors, lambda x: x.distance == 0)), weighted_rate
    )


@dataclass(frozen=True)
class NeighborModel(Model):
    """A k-nearest neighbors model that keeps its training data in a distributed DataFrame.

    A scored row that matches a training row on both ``keys`` and features gets that row as its first neighbor,
    even if other rows have identical features. The first ``numbers`` features are numeric and compared as is;
    the rest are indicators, which stay sparse.
    """

    train: DataFrame
    keys: Sequence[str]
    k: int
    weights: str
    numbers: int

    def with_score(self, df: DataFrame, output_col: str) -> DataFrame:
        return self.with_scores(df, {output_col: self})

    @classmethod
    def with_scores(
        cls, df: DataFrame, models: Mapping[str, "NeighborModel"]
    ) -> DataFrame:
        """Add a score column per model, using a single neighbor search with the largest k."""
        max_k_model = max(models.values(), key=lambda model: model.k)
        feature_cols = split_numeric_and_flags(max_k_model.numbers)
        train_df = max_k_model.train.select(
            *feature_cols, "row_key", col("label").cast("int")
        )
        train_df = train_df.toDF("point", "flags", "neighbor_id", "neighbor_label")
        df = materialize(df.withColumn("_query", monotonically_increasing_id()))
        votes = {
            name: neighbor_vote(F.slice("neighbors", 1, model.k), model.weights)
            for name, model in models.items()
        }
        neighbors_df = nearest_neighbors(
            df.select("_query", *feature_cols), train_df, max_k_model.k
        )
        if set(max_k_model.keys) <= set(df.columns):
            keyed_df = df.select(
                "_query", *feature_cols, row_key(max_k_model.keys).alias("neighbor_id")
            )
            neighbors_df = _move_self_match_first(
                neighbors_df, keyed_df.join(train_df, ["neighbor_id", "point", "flags"])
            )
        return df.join(neighbors_df.withColumns(votes), "_query").drop(
            "_query", "neighbors"
        )

    def save(self, spark: SparkSession, path: str) -> None:
        self.train.write.parquet(f"{path}/train")
        settings = {
            "keys": self.keys,
            "k": self.k,
            "weights": self.weights,
            "numbers": self.numbers,
        }
        filesystem.write_json(spark, f"{path}/settings.json", settings)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "NeighborModel":
        return cls(
            spark.read.parquet(f"{path}/train"),
            **filesystem.read_json(spark, f"{path}/settings.json"),
        )


def _move_self_match_first(
    neighbors_df: DataFrame, self_matches_df: DataFrame
) -> DataFrame:
    self_match = F.min(
        struct(lit(0.0).alias("distance"), "neighbor_id", "neighbor_label")
    ).alias("itself")
    reordered = array_prepend(array_remove("neighbors", col("itself")), col("itself"))
    joined_df = neighbors_df.join(
        self_matches_df.groupBy("_query").agg(self_match), "_query", "left"
    )
    return joined_df.select(
        "_query", coalesce(reordered, "neighbors").alias("neighbors")
    )


def fit_neighbors(train: TrainingSet, spec: ModelSpec) -> NeighborModel:
    """Wrap the training data in a model. All computation is deferred until scoring."""
    return NeighborModel(
        train.rows,
        train.keys,
        spec["n_neighbors"],
        spec["weights"],
        len(train.encoder.numbers),
    )
