"""Tests for training deep trees on large datasets one subtree at a time."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from lapsecast.models import branches, forest_parts, trees, vectors
from lapsecast.models.classifier import Classifier
from lapsecast.models.grid import expand_grid
from lapsecast.models.training import fit_grid, score_grid

FEATURES = ["a", "b", "is_open", "names"]


@pytest.fixture(autouse=True)
def rows_count_as_many(monkeypatch):
    monkeypatch.setattr(vectors, "ROWS_PER_TASK", 400)
    monkeypatch.setattr(branches, "FEW_NODES", 8)
    monkeypatch.setattr(branches, "CODES_PER_BRANCH", 2400)
    for module in (trees, forest_parts):
        monkeypatch.setattr(
            module,
            "grow_trees",
            lambda *_: pytest.fail("every task counted for every node"),
        )


@pytest.fixture(scope="module")
def table():
    rng = np.random.default_rng(0)
    a = rng.integers(-10, 30, 1000)
    b = rng.integers(0, 20, 1000) / 4
    city = rng.integers(0, 9, 1000)
    names = [
        [f"city={city_id}", "chain"][: 1 + (city_id == 3)] if city_id else []
        for city_id in city
    ]
    pdf = pd.DataFrame(
        {
            "id": range(1000),
            "a": a,
            "b": b,
            "is_open": rng.random(1000) < 0.5,
            "names": names,
        }
    )
    return pdf.assign(
        y=(a / 10 + pdf.is_open - 2 * (city == 1) + rng.normal(size=1000) > 1.5).astype(
            int
        )
    )


@pytest.fixture(scope="module")
def rows(spark, table):
    return spark.createDataFrame(pa.Table.from_pandas(table))


def fitted(df, grid):
    fits = fit_grid(df, expand_grid(grid), FEATURES, "y", ["id"])
    scores = score_grid(fits, df, ["id"]).toArrow().to_pandas()
    return fits, scores.pivot(index="id", columns="model_name", values="score")


def test_bagging_samples_per_tree_and_is_independent_of_subtree_size(
    spark, rows, table, monkeypatch, tmp_path
):
    grid = {"bagging": {"n_estimators": 3, "max_samples": 0.8}}
    (fit,), scores = fitted(rows, grid)
    (sub_forest,) = fit.classifier.model.parts
    root_rates = [
        root.rate
        for root in sub_forest.node_table(spark).where("node = tree").collect()
    ]
    assert len(set(root_rates)) == 3 and root_rates == pytest.approx(
        [table.y.mean()] * 3, abs=0.06
    )
    assert 0.85 < ((scores.bagging > 0.5) == table.y).mean() < 1

    monkeypatch.setattr(branches, "CODES_PER_BRANCH", 10**6)
    assert fitted(rows.repartition(3), grid)[1].equals(scores)
    fit.classifier.save(spark, str(tmp_path))
    reloaded = Classifier.load(spark, str(tmp_path)).score(rows).orderBy("id").collect()
    assert [row.score for row in reloaded] == scores.bagging.tolist()


@pytest.mark.parametrize("criterion, least", [("gini", 1), ("entropy", 5)])
def test_fully_grown_tree_splits_maximize_impurity_decrease(
    spark, rows, table, criterion, least
):
    (fit,), scores = fitted(
        rows, {"tree": {"criterion": criterion, "min_samples_leaf": least}}
    )
    nodes = {
        node.node: node
        for node in fit.classifier.model.parts[0].node_table(spark).collect()
    }
    indicators = [
        [name in names for name in fit.classifier.encoder.vocabulary]
        for names in table.names
    ]
    features = np.column_stack([table[FEATURES[:3]].astype(float), indicators])
    labels = table.y.to_numpy()

    def impurity(indices):
        class_probs = [
            prob
            for prob in (labels[indices].mean(), 1 - labels[indices].mean())
            if prob
        ]
        return len(indices) * sum(
            p * (1 - p) / 2 if criterion == "gini" else -p * np.log2(p)
            for p in class_probs
        )

    def assert_optimal_splits(node, indices):
        masks = (
            column <= value
            for column in features[indices].T
            for value in np.unique(column)
        )
        masks = (left for left in masks if least <= left.sum() <= len(left) - least)
        best_gain = max(
            (
                impurity(indices) - impurity(indices[left]) - impurity(indices[~left])
                for left in masks
            ),
            default=0,
        )
        assert (node.rate, node.decrease) == pytest.approx(
            (labels[indices].mean(), best_gain), abs=1e-8
        )
        if node.position < 0:
            assert (scores.tree[indices] == node.rate).all()
            return
        left = features[indices, node.position] <= node.threshold
        assert impurity(indices) - impurity(indices[left]) - impurity(
            indices[~left]
        ) == pytest.approx(best_gain)
        assert_optimal_splits(nodes[node.low], indices[left])
        assert_optimal_splits(nodes[node.high], indices[~left])

    assert len(nodes) > 100
    assert_optimal_splits(nodes[0], np.arange(len(table)))


def test_forest_splits_use_random_feature_subsets(spark, rows, table):
    (fit,), scores = fitted(
        rows, {"forest": {"n_estimators": 12, "max_features": 5, "max_depth": 6}}
    )
    roots = (
        fit.classifier.model.parts[0].node_table(spark).where("node = tree").collect()
    )
    assert (
        len({root.position for root in roots}) > 2
        and ((scores.forest > 0.5) == table.y).mean() > 0.75
    )
