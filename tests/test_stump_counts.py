"""Tests for the number of passes that decision stumps make over the training data."""

import pytest
from pyspark.sql.functions import lit

from lapsecast.models import stumps, vectors
from lapsecast.models.grid import expand_grid
from lapsecast.models.training import fit_grid
from lapsecast.models.vectors import FeatureEncoder, build_training_set
from tests.support import make_df

STUMP_CLASSIFIERS = expand_grid(
    {"tree": {"criterion": ["gini", "entropy"], "max_depth": 1}}
)


@pytest.fixture(scope="module")
def rows(spark):
    names = [[], ["b", "b"], ["a", None], ["c", "a"]]
    values = (
        (i, i % 7 - 3.0, i % 3 == 0, names[i % 4], int(i % 4 == 1 or i % 7 == 0))
        for i in range(300)
    )
    return make_df(
        spark,
        "id int, value double, is_open boolean, names array<string>, y int",
        values,
    )


@pytest.mark.parametrize(
    "features", [["value", "is_open", "names"], ["is_open", "value"], ["names"]]
)
def test_stumps_share_one_aggregation_and_match_vector_based_fits(
    rows, features, monkeypatch
):
    monkeypatch.setattr(vectors, "ROWS_PER_TASK", 200)
    train = build_training_set(rows, features, "y", ["id"])
    calls = []
    original_by_value = FeatureEncoder.by_value
    totals = train.size, train.positives
    expected = [
        stumps.fit_weighted_stump(train, spec["criterion"], lit(1.0), totals)[0]
        for spec in STUMP_CLASSIFIERS
    ]
    monkeypatch.setattr(
        FeatureEncoder,
        "by_value",
        lambda *args: calls.append(1) or original_by_value(*args),
    )
    assert [
        fit.classifier.model
        for fit in fit_grid(rows, STUMP_CLASSIFIERS, features, "y", ["id"])
    ] == expected
    assert len(calls) == 1


def test_stump_grid_does_not_checkpoint_training_data(rows, monkeypatch):
    monkeypatch.setattr(
        vectors,
        "checkpointed",
        lambda _: pytest.fail("the rows were shuffled and stored"),
    )
    fits = fit_grid(rows, STUMP_CLASSIFIERS, ["value", "names"], "y", ["id"])
    assert [
        fit.classifier.encoder.input_names[fit.classifier.model.position]
        for fit in fits
    ] == ["b", "b"]
