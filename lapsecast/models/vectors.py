"""Encode feature columns as vectors for model training."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    arrays_zip,
    bool_and,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    get,
    lit,
    posexplode,
    sequence,
    struct,
    transform,
    unwrap_udt,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from lapsecast.functions.numbers import finite
from lapsecast.sources.tables import create_small_table
from lapsecast.sources.workspace import checkpointed

# Limit the vocabulary size, because a model holds it in memory and sends it to every task.
MAX_INDICATORS = 4_000_000

ROWS_PER_TASK = 50_000
# Tree training stores every row in dense form.
VALUES_PER_TASK = 16_000_000
# MLlib computes split thresholds from a sample of at least this many rows.
THRESHOLD_SAMPLE_ROWS = 10_000


@dataclass(frozen=True)
class FeatureEncoder:
    """Encoder for a model's inputs: numeric or boolean columns, and array columns of indicator names.

    ``vocabulary`` holds the names seen in training; each maps to its own index in a sparse vector.
    """

    numbers: Sequence[str]
    name_lists: Sequence[str] = ()
    vocabulary: Sequence[str] = ()

    @classmethod
    def learn(cls, train: DataFrame, features: Sequence[str]) -> "FeatureEncoder":
        """Fit the encoder on a training set."""
        array_columns = [
            column
            for column in features
            if isinstance(train.schema[column].dataType, ArrayType)
        ]
        numeric_columns = [column for column in features if column not in array_columns]
        if not array_columns:
            return cls(numeric_columns)
        names = (
            train.select(explode(concat(*array_columns)).alias("name"))
            .dropna()
            .distinct()
        )
        vocabulary = sorted(row.name for row in names.take(MAX_INDICATORS + 1))
        if len(vocabulary) > MAX_INDICATORS:
            raise ValueError(
                f"{', '.join(array_columns)} hold over {MAX_INDICATORS} names, more than a model can"
            )
        return cls(numeric_columns, array_columns, vocabulary)

    @property
    def input_names(self) -> list[str]:
        """Feature names in vector index order."""
        return [*self.numbers, *self.vocabulary]

    def encode(self, rows: DataFrame) -> DataFrame:
        """Add the ``features`` vector. Missing numeric values become 0, and out-of-vocabulary names are ignored."""
        numeric_inputs, pipeline = self._recipe
        encoded = rows.withColumns(numeric_inputs)
        if self.name_lists:
            encoded = encoded.withColumn("_names", self._names())
        return pipeline.transform(encoded).drop(
            "_names", "_indicators", *numeric_inputs
        )

    def by_value(self, rows: DataFrame, *aggregates: Column) -> DataFrame:
        """Aggregate rows by feature ``position`` and nonzero ``value`` without building the vectors."""
        numeric_values = array(*self._recipe[0].values()).cast("array<double>")
        entries = rows.select(
            "_label", posexplode(numeric_values).alias("position", "value")
        ).where(col("value") != 0)
        numeric_stats = entries.groupBy("position", "value").agg(*aggregates)
        if not self.vocabulary:
            return numeric_stats
        indexed_names = enumerate(self.vocabulary, start=len(self.numbers))
        lookup = (
            {"position": position, "value": 1.0, "name": name}
            for position, name in indexed_names
        )
        lookup = create_small_table(
            rows.sparkSession, lookup, "position int, value double, name string"
        )
        names = rows.select(
            "_label", explode(array_distinct(self._names())).alias("name")
        )
        return numeric_stats.unionByName(
            names.groupBy("name").agg(*aggregates).join(lookup, "name").drop("name")
        )

    def _names(self) -> Column:
        return concat(*(coalesce(name, array()) for name in self.name_lists))

    @cached_property
    def _recipe(self) -> tuple[dict[str, Column], PipelineModel]:
        numeric_inputs = {
            f"_input_{index}": coalesce(finite(name), lit(0.0))
            for index, name in enumerate(self.numbers)
        }
        stages = []
        if self.vocabulary:
            params = {"inputCol": "_names", "outputCol": "_indicators", "binary": True}
            stages.append(
                CountVectorizerModel.from_vocabulary(list(self.vocabulary), **params)
            )
        input_columns = (
            [*numeric_inputs, "_indicators"] if stages else list(numeric_inputs)
        )
        return numeric_inputs, PipelineModel(
            [*stages, VectorAssembler(inputCols=input_columns, outputCol="features")]
        )


@dataclass(frozen=True)
class TrainingSet:
    """Encoded training rows (``row_key``, ``label``, ``features``) with their key columns and row counts.

    ``plain`` holds the same rows before encoding (``_label`` and the feature columns), in no particular order.
    If the models are saved permanently, ``home`` is their directory and ``name`` identifies this training set.
    """

    rows: DataFrame
    plain: DataFrame
    keys: Sequence[str]
    encoder: FeatureEncoder
    size: int
    positives: int
    home: str | None = None
    name: str = "train"

    @property
    def width(self) -> int:
        return len(self.encoder.numbers) + len(self.encoder.vocabulary)

    @property
    def has_both_classes(self) -> bool:
        return 0 < self.positives < self.size

    @property
    def partitions(self) -> int:
        return _num_partitions(self.size, self.width)

    @cached_property
    def moments(self) -> tuple[np.ndarray, np.ndarray]:
        """The mean and sample standard deviation of each feature."""
        summary = self.rows.select(
            Summarizer.metrics("mean", "std").summary(col("features"))
        ).first()[0]
        return summary["mean"].toArray(), summary["std"].toArray()


def build_training_set(
    train: DataFrame,
    features: Sequence[str],
    label: str,
    keys: Sequence[str],
    checkpoint: bool = True,
) -> TrainingSet:
    """Encode a training set once and checkpoint it to truncate its lineage before iterative training.

    Rows are partitioned and sorted by a hash of their keys, and the partition count depends only on the data.
    This makes a fit independent of input order, cluster configuration and task retries.
    ``checkpoint`` can be disabled for models that read only the unencoded rows.
    """
    encoder = FeatureEncoder.learn(train, features)
    binary_checks = (
        bool_and(col(name).cast("double").isin(0, 1)) for name in encoder.numbers
    )
    size, positives, *binary_flags = train.agg(
        count("*"), count_if(col(label) == 1), *binary_checks
    ).first()
    input_columns = [*encoder.numbers, *encoder.name_lists]
    unencoded = train.select(
        row_key(keys).alias("_key"),
        col(label).cast("double").alias("_label"),
        *input_columns,
    )
    partitioned = unencoded.repartition(
        _num_partitions(size, len(encoder.input_names)), "_key"
    ).sortWithinPartitions("_key")
    binary_mask = [
        is_binary and size > THRESHOLD_SAMPLE_ROWS
        for is_binary in (*binary_flags, *[True] * len(encoder.vocabulary))
    ]
    features = col("features").alias(
        "features", metadata=_build_ml_attributes(binary_mask)
    )
    rows = encoder.encode(partitioned).select(
        col("_key").alias("row_key"), col("_label").alias("label"), features
    )
    return TrainingSet(
        checkpointed(rows) if checkpoint else rows,
        unencoded,
        keys,
        encoder,
        size,
        positives,
    )


def row_key(keys: Sequence[str]) -> Column:
    """Hash the key columns to identify a row of a :class:`TrainingSet`."""
    return xxhash64(*keys)


def _num_partitions(size: int, width: int) -> int:
    return max(
        1, math.ceil(size / ROWS_PER_TASK), math.ceil(size * width / VALUES_PER_TASK)
    )


def _build_ml_attributes(flags: Sequence[bool]) -> dict:
    """Build metadata marking binary features. MLlib otherwise samples for thresholds and may miss a rare indicator.

    When the sample covers all rows, MLlib finds the same splits without this metadata, in about half the time.
    """
    binary_attrs = [
        {"idx": position} for position, is_binary in enumerate(flags) if is_binary
    ]
    return {
        "ml_attr": {
            "num_attrs": len(flags),
            **({"attrs": {"binary": binary_attrs}} if binary_attrs else {}),
        }
    }


def vector_entries() -> Column:
    """Return the ``position`` and ``value`` of each entry stored in ``features``. Sparse vectors omit zeros."""
    vector = unwrap_udt("features")
    positions = coalesce(
        vector["indices"], sequence(lit(0), F.size(vector["values"]) - 1)
    )
    return arrays_zip(positions.alias("position"), vector["values"].alias("value"))


def vector_value(position: int | Column) -> Column:
    """Return one element of the ``features`` vector without converting it to dense."""
    vector = unwrap_udt("features")
    value_index = coalesce(
        (array_position(vector["indices"], position) - 1).cast("int"), lit(position)
    )
    return coalesce(get(vector["values"], value_index), lit(0.0))


def split_numeric_and_flags(numbers: int) -> tuple[Column, Column]:
    """Split ``features`` into ``point``, the first ``numbers`` values, and ``flags``, the remaining nonzero indices.

    If there are no numeric features, ``point`` is ``[0.0]``.
    """
    point = (
        transform(sequence(lit(0), lit(numbers - 1)), vector_value)
        if numbers
        else lit([0.0])
    )
    flags = F.filter(
        vector_entries(), lambda entry: (entry.position >= numbers) & (entry.value != 0)
    )["position"]
    return point.alias("point"), flags.alias("flags")


def unwrap_vector() -> Column:
    """Convert ``features`` to an Arrow-compatible ``vector`` struct of ``indices`` (empty if dense) and ``values``.

    Neither field is ever null, because Spark takes quadratic time in the row count to fill a batch of null lists.
    """
    vector = unwrap_udt("features")
    indices = coalesce(vector["indices"], array().cast("array<int>"))
    return struct(indices.alias("indices"), vector["values"].alias("values")).alias(
        "vector"
    )


def stored_entries(
    vectors: pa.StructArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the stored entries of unwrapped vectors in COO format (row, column, value). Runs within a task."""
    values = vectors.field("values")
    indices = vectors.field("indices")
    sizes = values.value_lengths().to_numpy()
    row_indices = np.repeat(np.arange(len(vectors)), sizes)
    feature_indices = np.arange(len(row_indices)) - np.repeat(
        np.cumsum(sizes) - sizes, sizes
    )
    feature_indices[(indices.value_lengths().to_numpy() > 0)[row_indices]] = (
        indices.flatten().to_numpy()
    )
    return row_indices, feature_indices, values.flatten().to_numpy()


def extract_dense_columns(vectors: pa.StructArray, positions: np.ndarray) -> np.ndarray:
    """Extract ascending ``positions`` into a dense matrix with one row per unwrapped vector. Runs within a task."""
    sizes = vectors.field("values").value_lengths().to_numpy()
    if (
        not len(vectors.field("indices").flatten())
        and len(sizes)
        and 0 < sizes.min() == sizes.max() > positions[-1]
    ):
        # Dense vectors are stored contiguously, so they can be reshaped directly into a matrix.
        matrix = (
            vectors.field("values")
            .flatten()
            .to_numpy()
            .reshape(len(vectors), -1)
            .take(positions, axis=1)
        )
        matrix[:, positions < 0] = 0
        return matrix
    row_indices, feature_indices, values = stored_entries(vectors)
    column_indices = np.minimum(
        np.searchsorted(positions, feature_indices), len(positions) - 1
    )
    matrix = np.zeros((len(vectors), len(positions)))
    is_selected = positions[column_indices] == feature_indices
    matrix[row_indices[is_selected], column_indices[is_selected]] = values[is_selected]
    return matrix
