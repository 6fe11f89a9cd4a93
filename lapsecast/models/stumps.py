"""Decision stumps (depth-1 trees), fitted exactly with one aggregation and scored with one comparison."""

from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, inline, lit, when

from lapsecast.models.base import Model
from lapsecast.models.vectors import TrainingSet, vector_entries, vector_value
from lapsecast.operators.thresholds import evaluate_thresholds
from lapsecast.sources import filesystem
from lapsecast.sources.workspace import materialize


@dataclass(frozen=True)
class Stump(Model):
    """Rows whose feature at ``position`` is at most ``threshold`` go left. Each leaf predicts its positive rate."""

    position: int
    threshold: float
    left_rate: float
    right_rate: float

    def score(self) -> Column:
        """Return the score expression over the ``features`` column."""
        return when(
            vector_value(self.position) <= self.threshold, self.left_rate
        ).otherwise(self.right_rate)

    def with_score(self, df: DataFrame, output_col: str) -> DataFrame:
        return df.withColumn(output_col, self.score())

    def importances(self, spark: SparkSession, width: int) -> np.ndarray:
        return (np.arange(width) == self.position) * float(
            self.left_rate != self.right_rate
        )

    def save(self, spark: SparkSession, path: str) -> None:
        filesystem.write_json(spark, f"{path}/stump.json", asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Stump":
        return cls(**filesystem.read_json(spark, f"{path}/stump.json"))


def value_counts(train: TrainingSet) -> DataFrame:
    """Count rows and positives per feature value. Integer sums are order-independent, so ``train.plain`` suffices."""
    return _materialize_counts(
        train,
        train.encoder.by_value(
            train.plain, *_weighted_aggregates(lit(1.0), col("_label"))
        ),
    )


def fit_stump(
    train: TrainingSet, criterion: str = "gini", counts_df: DataFrame | None = None
) -> Stump:
    """Fit the best split over all distinct feature values, breaking ties by lowest position, then lowest threshold.

    Pass ``counts_df`` to reuse the training set's precomputed :func:`value_counts`.
    """
    return _find_best_split(
        train,
        counts_df or value_counts(train),
        criterion,
        (train.size, train.positives),
    )[0]


def fit_weighted_stump(
    train: TrainingSet, criterion: str, weight: Column, totals: tuple[float, float]
) -> tuple[Stump, float]:
    """Like :func:`fit_stump`, but with a per-row ``weight``. Return the stump and the total weight of its left leaf.

    ``totals`` holds the total weight of all rows and of the positive rows. Only nonzero values are
    aggregated, and each feature's zeros are derived by subtracting from the totals, so the cost scales
    with the number of stored entries rather than the vector size.
    """
    entries_df = train.rows.select("label", weight.alias("weight"), "features")
    entries_df = entries_df.select("label", "weight", inline(vector_entries())).where(
        col("value") != 0
    )
    counts_df = entries_df.groupBy("position", "value").agg(
        *_weighted_aggregates(col("weight"), col("label"))
    )
    return _find_best_split(
        train, _materialize_counts(train, counts_df), criterion, totals
    )


def _weighted_aggregates(weight: Column, label: Column) -> list[Column]:
    return [
        F.sum(weight).alias("rows"),
        F.sum(weight * label).alias("ones"),
        count("*").alias("n"),
    ]


def _materialize_counts(train: TrainingSet, counts_df: DataFrame) -> DataFrame:
    """Materialize the counts for multi-partition input; they are read twice, and each read would rescan all rows."""
    return materialize(counts_df) if train.partitions > 1 else counts_df


def _find_best_split(
    train: TrainingSet,
    counts_df: DataFrame,
    criterion: str,
    totals: tuple[float, float],
) -> tuple[Stump, float]:
    (total_weight, positive_weight), counts_df = totals, counts_df.withColumnRenamed(
        "value", "threshold"
    )
    zeros_df = counts_df.groupBy("position").agg(
        lit(0.0),
        total_weight - F.sum("rows"),
        positive_weight - F.sum("ones"),
        (train.size - F.sum("n")).alias("n"),
    )
    splits_df = evaluate_thresholds(
        counts_df.union(zeros_df).where(col("n") > 0),
        ["position"],
        criterion,
        train.size,
    )
    best = splits_df.orderBy(F.round("impurity", 12), "position", "threshold").first()
    if best is None:
        return (
            Stump(
                0, 0.0, positive_weight / total_weight, positive_weight / total_weight
            ),
            total_weight,
        )
    return (
        Stump(best.position, best.threshold, best.left_rate, best.right_rate),
        best.left_rows,
    )
