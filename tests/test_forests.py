import shutil
import threading
import time
from dataclasses import replace
from functools import partial
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.regression import RandomForestRegressionModel

from lapsecast.config import load_config
from lapsecast.models import forest_parts, forests, trees
from lapsecast.models.classifier import Classifier
from lapsecast.models.forest_parts import plan_sub_forests
from lapsecast.models.grid import expand_grid, model
from lapsecast.models.pool import Job, run_jobs
from lapsecast.models.training import build_fit_jobs, score_grid
from lapsecast.models.trees import TreeModel, estimate_node_count, grow_trees
from lapsecast.models.vectors import build_training_set
from tests.support import make_df, to_sorted_tuples


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=600)
    is_open = rng.random(600) < 0.5
    city = rng.integers(0, 12, 600)
    y = x + is_open - 1.5 * (city < 3) + rng.normal(size=600) > 1
    columns = (
        range(600),
        x,
        is_open.tolist(),
        ([f"city={city_id}"] for city_id in city),
        y.astype(int),
    )
    return make_df(
        spark,
        "id int, x double, is_open boolean, names array<string>, y int",
        zip(*columns),
    )


@pytest.fixture(scope="module")
def train(rows):
    return build_training_set(
        rows.where("id < 400"), ["x", "is_open", "names"], "y", ["id"]
    )


@pytest.fixture(scope="module")
def fits(spark, train):
    grid = {
        "forest": {
            "criterion": ["gini", "entropy"],
            "n_estimators": [4, 9],
            "max_depth": [2, 6],
        }
    }
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(forest_parts, "NODES_PER_PART", 3 * 128)
        return {
            fit.spec.name: fit
            for fit in run_jobs(spark, build_fit_jobs(train, expand_grid(grid)))
        }


def name(n_estimators, max_depth, criterion="gini"):
    return (
        f"forest-criterion{criterion}-n_estimators{n_estimators}-max_depth{max_depth}"
    )


def collect_scores(classifier, rows):
    return np.array(
        [
            score
            for _, score in to_sorted_tuples(
                classifier.score(rows).select("id", "score")
            )
        ]
    )


def mllib_scores(mllib_model, train, rows):
    return collect_scores(Classifier(None, train.encoder, TreeModel(mllib_model)), rows)


@pytest.mark.parametrize(
    "criterion, saved",
    [
        ("gini", RandomForestRegressionModel),
        ("entropy", RandomForestClassificationModel),
    ],
)
def test_forest_score_is_mean_of_mllib_sub_forest_scores(
    fits, train, rows, criterion, saved
):
    classifier = fits[name(9, 6, criterion)].classifier
    sub_forest_scores = [
        mllib_scores(saved.load(sub_forest.folder), train, rows)
        for sub_forest in classifier.model.parts
    ]
    assert len(sub_forest_scores) == 3 and not np.allclose(
        sub_forest_scores[0], sub_forest_scores[1]
    )
    assert np.allclose(
        collect_scores(classifier, rows), np.mean(sub_forest_scores, axis=0)
    )


def test_smaller_and_shallower_forests_match_mllib_with_same_seeds(
    fits, train, rows, monkeypatch
):
    monkeypatch.setattr(forest_parts, "NODES_PER_PART", 3 * 128)
    largest_fit = fits[name(9, 6)]
    small_classifier = fits[name(4, 2)].classifier
    plans = plan_sub_forests([largest_fit.spec], train)[largest_fit.spec.name][:2]
    mllib_forests = [
        grow_trees(train, replace(plan, parameters={**plan.parameters, "max_depth": 2}))
        for plan in plans
    ]
    expected_trees = [
        tree for sub_forest in mllib_forests for tree in sub_forest.trees
    ][:4]
    assert small_classifier.model.parts == largest_fit.classifier.model.parts[:2]
    assert np.allclose(
        collect_scores(small_classifier, rows),
        np.mean([mllib_scores(tree, train, rows) for tree in expected_trees], axis=0),
    )


def test_scores_are_unchanged_when_broadcasting_one_sub_forest_at_a_time(
    spark, fits, rows, monkeypatch
):
    selected_fits = [fits[name(9, 6)], fits[name(4, 2)]]
    expected = to_sorted_tuples(score_grid(selected_fits, rows, ["id"]))
    broadcasts = []
    original_broadcast = spark.sparkContext.broadcast

    def broadcast_spy(sub_forests):
        assert len(sub_forests) == 1 and not any(
            previous._jbroadcast.isValid() for previous in broadcasts
        )
        broadcasts.append(original_broadcast(sub_forests))
        return broadcasts[-1]

    monkeypatch.setattr(forests, "NODES_PER_PASS", 1)
    monkeypatch.setattr(spark.sparkContext, "broadcast", broadcast_spy)
    assert (
        to_sorted_tuples(score_grid(selected_fits, rows, ["id"])) == expected
        and len(broadcasts) == 3
    )


def test_saved_forest_is_self_contained_and_relocatable(spark, fits, rows, tmp_path):
    original = fits[name(4, 2)].classifier
    original.save(spark, str(tmp_path / "saved"))
    shutil.copytree(tmp_path / "saved", tmp_path / "copy")
    loaded = Classifier.load(spark, str(tmp_path / "copy"))
    assert all(
        sub_forest.folder.startswith(str(tmp_path / "copy"))
        for sub_forest in loaded.model.parts
    )
    assert np.array_equal(collect_scores(loaded, rows), collect_scores(original, rows))


def test_single_tree_feature_importances_match_mllib(spark, fits, train):
    first_tree = replace(fits[name(4, 6)].classifier.model, trees=1)
    first_tree = replace(first_tree, parts=first_tree.parts[:1])
    actual = first_tree.importances(spark, train.width)
    expected = (
        RandomForestRegressionModel.load(first_tree.parts[0].folder)
        .trees[0]
        .featureImportances.toArray()
    )
    assert np.allclose(actual / actual.sum(), expected)


@pytest.mark.parametrize("size", [5_000, 300_000, 10**9])
def test_selection_grid_plans_1000_trees_in_bounded_sub_forests(size):
    train = SimpleNamespace(size=size, positives=size // 5)
    specs = [
        spec for spec in load_config("selection").models if spec.family == "forest"
    ]
    plans = plan_sub_forests(specs, train)
    sub_forests = {
        sub_forest.name: sub_forest for plan in plans.values() for sub_forest in plan
    }.values()
    assert (
        len(specs) == 12
        and sum(sub_forest["n_estimators"] for sub_forest in sub_forests) == 1000
    )
    assert len({sub_forest["random_state"] for sub_forest in sub_forests}) == len(
        sub_forests
    )
    for sub_forest in sub_forests:
        assert sub_forest["n_estimators"] <= max(
            1, forest_parts.NODES_PER_PART / estimate_node_count(train, sub_forest)
        )


def test_sub_forest_depth_matches_deepest_forest_using_it():
    specs = [
        model("deep", "forest", max_depth=9),
        model("wide", "forest", n_estimators=50, max_depth=2),
    ]
    plans = plan_sub_forests(specs, SimpleNamespace(size=1000, positives=200))
    assert [
        (sub_forest["n_estimators"], sub_forest["max_depth"])
        for sub_forest in plans["wide"]
    ] == [(10, 9), (40, 2)]
    assert plans["deep"] == plans["wide"][:1]


def test_entropy_trees_are_skipped_on_unsupported_spark_version(
    spark, train, monkeypatch
):
    monkeypatch.setattr(trees, "UNPRUNED_RELEASES", ())
    specs = expand_grid(
        {"tree": {"criterion": "entropy"}, "forest": {"criterion": "entropy"}}
    )
    assert all(
        "not supported on Spark" in fit.reason
        for fit in run_jobs(spark, build_fit_jobs(train, specs))
    )


def test_pool_respects_concurrency_and_memory_limits(spark):
    running = []
    snapshots = []
    lock = threading.Lock()

    def run_task(driver_bytes):
        with lock:
            running.append(driver_bytes)
            snapshots.append(list(running))
        time.sleep(0.05)
        running.remove(driver_bytes)
        return driver_bytes

    memory_requests = [0, 40, 0, 40, 500, 40, 0, 40, 0, 0]
    assert (
        run_jobs(
            spark,
            [
                Job(partial(run_task, request), driver_bytes=request)
                for request in memory_requests
            ],
            4,
            100,
        )
        == memory_requests
    )
    assert 1 < max(map(len, snapshots)) <= 4 and all(
        sum(snapshot) <= 100 or sum(snapshot) == 500 for snapshot in snapshots
    )


def test_pool_prioritizes_by_cost_runs_shared_dependencies_once_and_fails_fast(spark):
    execution_order = []

    def make_job(label, **kwargs):
        return Job(
            lambda *upstream_results: execution_order.append(label)
            or "".join([*upstream_results, label]),
            **kwargs,
        )

    shared_job = make_job("a", cost=5)
    jobs = [
        make_job("d"),
        make_job("b", needs=[shared_job]),
        make_job("c", needs=[shared_job]),
        make_job("e", cost=1),
    ]
    assert run_jobs(spark, jobs, slots=1) == [
        "d",
        "ab",
        "ac",
        "e",
    ] and execution_order == list("abced")
    with pytest.raises(ZeroDivisionError):
        run_jobs(spark, [Job(lambda: 1 / 0), make_job("f")], slots=1)
    assert "f" not in execution_order
