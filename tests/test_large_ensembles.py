"""Tests for large tree ensembles, whose Spark job count must not grow with tree count or depth."""

import uuid

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from lapsecast.models import branches, forest_parts, vectors
from lapsecast.models.grid import expand_grid
from lapsecast.models.training import fit_grid, score_grid

FEATURES = ["x", "size", "is_open", "names"]


@pytest.fixture(scope="module")
def table():
    rng = np.random.default_rng(0)
    x = rng.normal(size=900)
    size = rng.geometric(0.03, 900)
    city = rng.integers(0, 9, 900)
    names = [
        [f"city={city_id}", "chain"][: 1 + (city_id == 3)] if city_id else []
        for city_id in city
    ]
    pdf = pd.DataFrame(
        {
            "id": range(900),
            "x": x,
            "size": size,
            "is_open": rng.random(900) < 0.5,
            "names": names,
        }
    )
    return pdf.assign(
        y=(
            x + size / 50 + pdf.is_open - 2 * (city == 1) + rng.normal(size=900) > 1.5
        ).astype(int)
    )


@pytest.fixture(scope="module")
def rows(spark, table):
    return spark.createDataFrame(pa.Table.from_pandas(table))


def fitted(df, grid):
    """Fit the grid and return the fitted models, their scores by row and model, and the Spark job count for fitting."""
    sc = df.sparkSession.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        fits = fit_grid(df, expand_grid(grid), FEATURES, "y", ["id"])
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    scores = score_grid(fits, df, ["id"]).toArrow().to_pandas()
    num_jobs = len(sc.statusTracker().getJobIdsForGroup(job_group))
    return (
        fits,
        scores.pivot(index="id", columns="model_name", values="score"),
        num_jobs,
    )


@pytest.mark.parametrize("rows_per_task", [1000, 400])
def test_large_forest_trains_all_trees_with_bounded_job_count(
    spark, rows, table, monkeypatch, rows_per_task
):
    monkeypatch.setattr(vectors, "ROWS_PER_TASK", rows_per_task)
    grid = {"forest": {"n_estimators": 500}}
    (fit,), scores, num_jobs = fitted(rows, grid)
    assert 0 < num_jobs < 25
    (part,) = fit.classifier.model.parts
    nodes = part.node_table(spark).toArrow().to_pandas().sort_values("node")
    roots = nodes.groupby("tree").first()
    assert roots.index.tolist() == list(range(500)) and len(nodes) == part.nodes
    assert (
        roots.rate.mean() == pytest.approx(table.y.mean(), abs=0.005)
        and roots.rate.nunique() > 400
    )
    assert (
        roots.position.nunique() > 8
        and ((scores.forest > 0.5) == table.y).mean() > 0.85
    )
    assert fitted(rows.repartition(3), grid)[1].equals(scores)


def test_data_exceeding_task_limit_is_partitioned_by_branch(rows, table, monkeypatch):
    monkeypatch.setattr(forest_parts, "CODES_PER_WHOLE_TREE", 900)
    monkeypatch.setattr(
        forest_parts,
        "grow_from_roots",
        lambda *_: pytest.fail("one task took all rows"),
    )
    _, scores, _ = fitted(rows, {"forest": {"n_estimators": 500, "max_depth": 3}})
    assert (
        scores.forest[table.y == 1].mean() > scores.forest[table.y == 0].mean() + 0.05
    )


def test_feature_sampling_is_uniform_with_fixed_count_per_node():
    feature_mask = branches._sample_features(40_000, 12, 3, np.random.default_rng(0))
    assert (feature_mask.sum(axis=1) == 3).all() and feature_mask.mean(
        axis=0
    ) == pytest.approx([0.25] * 12, abs=0.01)


def test_boosting_in_large_grid_matches_mllib_with_bounded_job_count(rows):
    grid = {
        "boosting": {
            "n_estimators": 15,
            "learning_rate": 0.5,
            "min_samples_leaf": 10,
            "max_bins": 16,
        }
    }
    _, scores, num_jobs = fitted(
        rows, {**grid, "forest": {"n_estimators": 500, "max_depth": 1}}
    )
    assert 0 < num_jobs < 25
    _, mllib_scores, num_jobs = fitted(rows, grid)
    assert num_jobs > 45 and scores.boosting.tolist() == pytest.approx(
        mllib_scores.boosting.tolist(), abs=1e-7
    )
