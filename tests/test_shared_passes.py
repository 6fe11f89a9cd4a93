"""Tests that models trained with shared data passes match models trained independently."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark import SparkContext

from lapsecast.models import forest_parts, newton, vectors
from lapsecast.models.grid import expand_grid
from lapsecast.models.linear import fit_linear, fit_together
from lapsecast.models.pool import run_jobs
from lapsecast.models.training import build_fit_jobs
from lapsecast.models.trees import fit_tree
from lapsecast.models.vectors import build_training_set
from lapsecast.session import run_in_parallel
from tests.support import assert_same_rows, make_df

FEATURES = ["x", "copy", "income", "names"]
LINEAR_CLASSIFIERS = expand_grid(
    {"logistic": {"C": [0.05, 10], "penalty": ["l1", "l2"]}, "svm": {"C": [0.05, 10]}}
)


@pytest.fixture(scope="module")
def rows(spark):
    """Return data with collinear features, widely varying scales and indicators seen in only one class."""
    rng = np.random.default_rng(0)
    x = rng.normal(size=500)
    income = rng.lognormal(10, 1, 500)
    city = rng.zipf(2, 500) % 15
    y = x - (city == 1) + rng.normal(size=500) > 0.5
    columns = (
        range(500),
        x,
        x,
        income,
        ([f"city={city_id}"] for city_id in city),
        y.astype(int),
    )
    return make_df(
        spark,
        "id int, x double, copy double, income double, names array<string>, y int",
        zip(*columns),
    )


@pytest.fixture(scope="module")
def train(rows):
    return build_training_set(rows, FEATURES, "y", ["id"])


@pytest.fixture(scope="module")
def together(train):
    """Fit the grid jointly and return the models and the number of data passes."""
    calls = []
    original_mean_derivatives = newton._mean_derivatives
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            newton,
            "_mean_derivatives",
            lambda *args: calls.append(1) or original_mean_derivatives(*args),
        )
        return fit_together(train, LINEAR_CLASSIFIERS), len(calls)


def test_joint_fit_matches_mllib_objective_in_few_passes(spark, train, together):
    (models, num_passes), train_rows = together, train.rows.collect()
    feature_matrix = np.array([row.features.toArray() for row in train_rows])
    signed_labels = [2 * row.label - 1 for row in train_rows]

    def compute_objective(spec, model):
        margins = signed_labels * (feature_matrix @ model.weights + model.intercept)
        weights = model.weights * feature_matrix.std(0, ddof=1)
        losses = (
            np.maximum(1 - margins, 0)
            if spec.family == "svm"
            else np.logaddexp(0, -margins)
        )
        return spec["C"] * losses.sum() + (
            np.abs(weights).sum() if spec["penalty"] == "l1" else weights @ weights / 2
        )

    for spec, mllib_model in zip(
        LINEAR_CLASSIFIERS,
        run_in_parallel(
            spark,
            [lambda spec=spec: fit_linear(train, spec) for spec in LINEAR_CLASSIFIERS],
        ),
    ):
        assert (
            0.99
            < compute_objective(spec, models[spec.name])
            / compute_objective(spec, mllib_model)
            < 1.0002
        ), spec.name
    assert num_passes < 60 and models["logistic-C0.05-penaltyl1"].weights.count(0) > 5


def test_model_is_independent_of_other_models_in_grid(train, together):
    assert fit_together(train, LINEAR_CLASSIFIERS[:1]).items() < together[0].items()


def test_tree_aggregation_of_partial_sums_gives_same_weights(
    rows, together, monkeypatch
):
    monkeypatch.setattr(vectors, "ROWS_PER_TASK", 100)
    monkeypatch.setattr(newton, "_FAN_IN", 2)
    ((name, model),) = fit_together(
        build_training_set(rows, FEATURES, "y", ["id"]), LINEAR_CLASSIFIERS[1:2]
    ).items()
    assert model.standard_weights == pytest.approx(
        together[0][name].standard_weights, abs=1e-9
    )


def test_depth_grid_grows_only_the_deepest_tree(spark, train, rows, monkeypatch):
    captured_plans = []
    original_grow_trees = forest_parts.grow_trees
    monkeypatch.setattr(
        forest_parts,
        "grow_trees",
        lambda data, plan: captured_plans.append(plan)
        or original_grow_trees(data, plan),
    )
    for fit in run_jobs(
        spark, build_fit_jobs(train, expand_grid({"tree": {"max_depth": [2, 6]}}))
    ):
        reference_classifier = replace(fit.classifier, model=fit_tree(train, fit.spec))
        assert_same_rows(
            *(
                classifier.score(rows).select("id", "score")
                for classifier in (fit.classifier, reference_classifier)
            )
        )
    assert [plan.depth_limit for plan in captured_plans] == [6]


def test_derivatives_from_matrices_are_identical_across_core_counts(rows, monkeypatch):
    monkeypatch.setattr(vectors, "ROWS_PER_TASK", 100)
    train = build_training_set(rows, FEATURES, "y", ["id"])
    derivatives = []
    for cores in (1, 3):
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        matrices_df = newton._materialize_input_matrices(train)
        assert matrices_df.count() == 5 and matrices_df.rdd.getNumPartitions() == cores
        derivatives.append(
            newton._mean_derivatives(
                train,
                matrices_df,
                [newton.LossPoint(np.zeros(train.width + 1), 0.0, 1.0)],
            )
        )
    assert np.array_equal(*derivatives) and derivatives[0][0, 0, 0] == pytest.approx(
        np.log(2)
    )
