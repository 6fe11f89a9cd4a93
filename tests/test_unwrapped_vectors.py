"""Tests for passing unwrapped feature vectors to tasks as Arrow arrays."""

import numpy as np
from pyspark.ml.linalg import Vectors

from lapsecast.models import vectors

DENSE_VECTORS = [Vectors.dense(1, 0, 3), Vectors.dense(4, 5, 6)]
SPARSE_VECTORS = [Vectors.sparse(3, {2: 7}), Vectors.sparse(3, {})]


def unwrap_to_arrow(spark, feature_vectors):
    df = spark.createDataFrame([(vector,) for vector in feature_vectors], ["features"])
    return df.select(vectors.unwrap_vector()).toArrow()[0].combine_chunks()


def test_dense_and_sparse_vectors_unwrap_without_null_indices(spark):
    mixed_batch = unwrap_to_arrow(
        spark, [DENSE_VECTORS[0], *SPARSE_VECTORS, DENSE_VECTORS[1]]
    )
    assert mixed_batch.field("indices").null_count == 0
    assert vectors.extract_dense_columns(mixed_batch, np.arange(3)).tolist() == [
        [1, 0, 3],
        [0, 0, 7],
        [0, 0, 0],
        [4, 5, 6],
    ]


def test_dense_vectors_use_matrix_fast_path(spark, monkeypatch):
    batch = unwrap_to_arrow(spark, [*SPARSE_VECTORS, *DENSE_VECTORS])
    positions = np.array([-1, 0, 2])
    assert vectors.extract_dense_columns(batch[1:], positions).tolist() == [
        [0, 0, 0],
        [0, 1, 3],
        [0, 4, 6],
    ]
    assert vectors.extract_dense_columns(batch[1:2], positions[:1]).tolist() == [[0]]
    monkeypatch.setattr(vectors, "stored_entries", None)
    assert vectors.extract_dense_columns(batch[2:], positions).tolist() == [
        [0, 1, 3],
        [0, 4, 6],
    ]
