"""Tests that results are unchanged when executor loss removes shuffle files and cached blocks."""

import pytest

from lapsecast.plans import (
    classifiers,
    neighborhood,
    neighborhood_sql,
    scores,
    scores_sql,
)
from tests.support import assert_same_rows, losing_executor_data, run_duckdb_sql


@pytest.mark.parametrize(
    "job, sql",
    [
        pytest.param(scores.at_risk_lists, scores_sql.AT_RISK_LISTS, id="ranks"),
        pytest.param(
            neighborhood.nonrenewal_hotspots,
            neighborhood_sql.NONRENEWAL_HOTSPOTS,
            id="hotspots",
        ),
    ],
)
def test_jobs_recover_from_executor_loss(spark, awkward_dir, job, sql):
    with losing_executor_data(spark):
        actual = job(spark, awkward_dir).toArrow()
    assert_same_rows(actual, run_duckdb_sql(sql, awkward_dir))


def test_forest_scores_are_unchanged_after_executor_loss(spark, awkward_dir):
    def compute_forest_scores():
        return classifiers.fit_and_score_grid(
            spark, awkward_dir, {"forest": {"max_depth": 6}}
        )[1].toArrow()

    with losing_executor_data(spark):
        scores_after_loss = compute_forest_scores()
    assert_same_rows(scores_after_loss, compute_forest_scores())
