"""Tests for gradient boosting on large datasets, which aggregates over encoded blocks."""

import numpy as np
import pytest

from lapsecast.models import boosted_blocks, boosting, vectors
from lapsecast.models.classifier import Classifier
from lapsecast.models.grid import model
from lapsecast.models.training import fit_grid
from tests.support import make_df, to_sorted_tuples


def test_block_boosting_matches_mllib(spark, monkeypatch, tmp_path):
    rng = np.random.default_rng(0)
    x = rng.integers(-9, 20, 900) / 2
    is_open = rng.random(900) < 0.5
    city = rng.integers(0, 6, 900)
    y = x / 4 + is_open - 2 * (city == 1) + rng.normal(size=900) > 1
    names = ([f"city={city_id}"] if city_id else [] for city_id in city)
    schema = "id int, x double, is_open boolean, names array<string>, y int"
    df = make_df(
        spark, schema, zip(range(900), x, is_open.tolist(), names, y.astype(int))
    )
    spec = model(
        "boosted", "boosting", n_estimators=5, learning_rate=0.5, min_samples_leaf=3
    )

    def fit_classifier():
        return fit_grid(df, [spec], ["x", "is_open", "names"], "y", ["id"])[
            0
        ].classifier

    def collect_scores(classifier):
        return [
            score
            for _, score in to_sorted_tuples(classifier.score(df).select("id", "score"))
        ]

    mllib_classifier = fit_classifier()
    monkeypatch.setattr(vectors, "ROWS_PER_TASK", 100)
    monkeypatch.setattr(boosted_blocks, "FEW_PARTITIONS", 4)
    monkeypatch.setattr(boosted_blocks, "TREES_PER_STORE", 2)
    monkeypatch.setattr(
        boosting,
        "GBTClassifier",
        lambda **_: pytest.fail("every row became several objects"),
    )
    block_classifier = fit_classifier()
    assert (block_scores := collect_scores(block_classifier)) == pytest.approx(
        collect_scores(mllib_classifier), abs=1e-7
    )
    block_importances, mllib_importances = (
        clf.model.importances(spark, 7) for clf in (block_classifier, mllib_classifier)
    )
    assert block_importances / block_importances.sum() == pytest.approx(
        mllib_importances, abs=1e-7
    )

    monkeypatch.setattr(boosted_blocks, "_BLOCKS_PER_TASK", (2, 2))
    monkeypatch.setattr(boosted_blocks, "MAX_SUMS", 1100)
    fit_classifier().save(spark, str(tmp_path))
    assert collect_scores(Classifier.load(spark, str(tmp_path))) == block_scores


def test_boosting_switches_to_blocks_at_five_partitions(spark, monkeypatch):
    df = make_df(
        spark,
        "id int, x double, y int",
        ((i, float(i % 10), int(i % 10 > 6)) for i in range(500)),
    )
    monkeypatch.setattr(vectors, "ROWS_PER_TASK", 100)
    monkeypatch.setattr(
        boosting,
        "GBTClassifier",
        lambda **_: pytest.fail("every pass took two tasks per partition"),
    )
    (fit,) = fit_grid(
        df, [model("boosted", "boosting", n_estimators=2)], ["x"], "y", ["id"]
    )
    assert all(
        (score > 0.5) == y
        for y, score in to_sorted_tuples(fit.classifier.score(df).select("y", "score"))
    )
