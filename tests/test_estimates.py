"""Tests that approximate and hash-based jobs stay within their documented bounds."""

import math

import numpy as np
import pandas as pd
import pytest

from lapsecast.operators.counting import estimate_distinct
from lapsecast.operators.splits import hold_out_random
from lapsecast.plans.common_sql import LICENSE_RECORDS
from lapsecast.plans.exploration import approx_distinct_sites
from lapsecast.plans.preparation import hashed_names
from lapsecast.plans.profiling import approx_feature_quantiles
from lapsecast.plans.scores import (
    approx_precision_recall,
    precision_recall_curves,
    read_curve,
)
from lapsecast.plans.splitting import random_holdout
from tests.support import assert_same_rows, sample_dir, run_duckdb_sql, to_sorted_tuples


def assert_near_rank(fraction, exclusive_rank, inclusive_rank, count):
    assert (
        exclusive_rank <= (fraction + 0.001) * count + 1
        and inclusive_rank >= (fraction - 0.001) * count - 1
    )


def test_approx_distinct_sites_per_group_are_within_tolerance(spark, awkward_dir):
    exact_sql = f"""
    SELECT breakdown, group_value, count(DISTINCT (account_number, site_number)), count(DISTINCT account_number)
    FROM (SELECT * REPLACE (issue_year::TEXT AS issue_year, ward::TEXT AS ward), 'all' AS "all" FROM ({LICENSE_RECORDS}))
    UNPIVOT (group_value FOR breakdown IN ("all", issue_year, ward, license_description))
    WHERE issued IS NOT NULL GROUP BY ALL"""
    estimates = to_sorted_tuples(approx_distinct_sites(spark, awkward_dir))
    for estimate, expected in zip(
        estimates, to_sorted_tuples(run_duckdb_sql(exact_sql, awkward_dir)), strict=True
    ):
        assert estimate[:2] == expected[:2] and estimate[2:] == pytest.approx(
            expected[2:], rel=0.04, abs=1
        )


def test_distinct_estimate_is_within_tolerance_at_high_cardinality(spark):
    df = spark.range(600_000).selectExpr("id % 200000 AS key")
    assert estimate_distinct(df, [], {"keys": ["key"]}).first()[
        "keys"
    ] == pytest.approx(200_000, rel=0.04)


def test_yearly_quantiles_are_within_rank_tolerance(spark, awkward_dir):
    features = pd.read_parquet(f"{awkward_dir}/saved_features.parquet")
    estimates = to_sorted_tuples(approx_feature_quantiles(spark, awkward_dir))
    assert len(estimates) == 9 * features.panel_year.nunique() * 5
    for column, year, pct, count, estimate in estimates:
        values = features[column][
            (features.panel_year == year) & np.isfinite(features[column])
        ].to_numpy()
        assert count == len(values) and estimate in values
        assert_near_rank(
            pct / 100, (values < estimate).sum(), (values <= estimate).sum(), count
        )


def test_approx_precision_recall_is_exact_at_reported_thresholds(spark, awkward_dir):
    scores = pd.read_parquet(f"{awkward_dir}/run_scores.parquet")
    valid_scores = scores[np.isfinite(scores.score) & scores.outcome.isin([0, 1])]
    groups = valid_scores.groupby(["run_id", "model_name", "split_index"])
    arrays_by_key = {
        key: group[["score", "outcome"]].to_numpy().T for key, group in groups
    }
    points = to_sorted_tuples(approx_precision_recall(spark, awkward_dir))
    assert [point[:4] for point in points] == [
        (*key, percent) for key in sorted(arrays_by_key) for percent in range(1, 101)
    ]
    for *key, percent, threshold, flagged_count, precision, recall in points:
        values, outcomes = arrays_by_key[tuple(key)]
        flagged_outcomes = outcomes[values >= threshold]
        assert threshold in values
        assert_near_rank(
            percent / 100,
            (values > threshold).sum(),
            len(flagged_outcomes),
            len(values),
        )
        assert flagged_count == len(flagged_outcomes)
        assert (precision, recall) == pytest.approx(
            (flagged_outcomes.mean(), flagged_outcomes.sum() / max(outcomes.sum(), 1))
        )


def test_read_curve_returns_only_requested_curve_from_shared_directory(
    spark, awkward_dir, tmp_path
):
    all_curves_df = precision_recall_curves(spark, awkward_dir, str(tmp_path))
    curve_df = read_curve(spark, str(tmp_path), "a/b=c", "svm é\n", 1)
    assert curve_df.count() > 1
    assert_same_rows(curve_df, all_curves_df.where("run_id = 'a/b=c'"))


def test_random_holdout_is_unbiased_and_deterministic(spark):
    holdout_df = random_holdout(spark, sample_dir("sf0.1"))
    pdf = holdout_df.toArrow().to_pandas()
    for grouping in (
        pdf.panel_year,
        pdf.not_renewed_2yrs,
        pdf.row_id > pdf.row_id.median(),
    ):
        for _, is_test in (pdf.set_role == "test").groupby(grouping):
            assert abs(is_test.sum() - 0.3 * len(is_test)) <= 1 + 5 * math.sqrt(
                0.21 * len(is_test)
            )
    assert_same_rows(
        hold_out_random(holdout_df.drop("set_role").repartition(5), ["row_id"]),
        holdout_df,
    )
    assert to_sorted_tuples(
        random_holdout(spark, sample_dir("sf0.1"), seed=1)
    ) != to_sorted_tuples(holdout_df)


def test_names_and_hashes_correspond_one_to_one(spark, awkward_dir):
    rows = to_sorted_tuples(hashed_names(spark, awkward_dir))
    pairs = {(name, name_hash) for _, name, name_hash in rows}
    assert len(rows) == len({license_id for license_id, *_ in rows})
    assert (
        len(pairs)
        == len({name for name, _ in pairs})
        == len({name_hash for _, name_hash in pairs})
    )
    assert (
        all((name is None) == (name_hash is None) for name, name_hash in pairs)
        and (None, None) in pairs
    )
