"""Tests for the per-iteration cost of the linear model solver."""

import numpy as np

from lapsecast.models import newton, vectors


def test_small_aggregation_avoids_shuffle_and_is_bitwise_identical(spark, monkeypatch):
    monkeypatch.setattr(vectors, "ROWS_PER_TASK", 50)
    df = spark.range(500).selectExpr("id", "sin(id) AS x", "int(id % 3 = 0) AS y")
    train = vectors.build_training_set(df, ["x"], "y", ["id"])
    matrices = newton._materialize_input_matrices(train)
    loss_points = [newton.LossPoint(np.array([0.1, -0.7]), 0.0, 1.0)]
    with monkeypatch.context() as patch:
        patch.setattr(type(df.groupBy()), "applyInArrow", None)
        driver_result = newton._mean_derivatives(train, matrices, loss_points)
    monkeypatch.setattr(newton, "_COLLECTED_BYTES", 0)
    assert np.array_equal(
        driver_result, newton._mean_derivatives(train, matrices, loss_points)
    )


def test_smoothed_hinge_loss_is_computed_only_near_margin(monkeypatch):
    inputs = np.random.default_rng(0).normal(size=(5000, 3))
    point = newton.LossPoint(np.array([0.5, -1, 2]), 1.0, 0.001)
    scaled_slack = (1 - inputs @ point.weights) / point.corner
    smoothed_inputs = []
    logaddexp = np.logaddexp
    slopes = (1 + np.tanh(scaled_slack / 2)) / 2
    monkeypatch.setattr(
        np,
        "logaddexp",
        lambda zero, values: smoothed_inputs.extend(values) or logaddexp(zero, values),
    )
    sums = newton._loss_derivatives(inputs, point)
    assert np.allclose(
        sums[0],
        [point.corner * logaddexp(0, scaled_slack).sum(), *-slopes @ inputs],
        rtol=1e-14,
        atol=0,
    )
    assert np.allclose(
        sums[1:, 1:],
        inputs.T * slopes * (1 - slopes) / point.corner @ inputs,
        rtol=1e-10,
    )
    assert 0 < len(smoothed_inputs) < 200
