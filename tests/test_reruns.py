"""Tests for resuming interrupted runs and refreshing runs when their input changes."""

import os
from dataclasses import replace
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from lapsecast.config import load_config, parse_config
from lapsecast.models import forest_parts, training
from lapsecast.models.classifier import Classifier
from lapsecast.models.grid import FAMILIES, expand_grid
from lapsecast.plans.runs import (
    FitLimitReached,
    execute_run,
    find_latest_run,
    refresh_run,
)
from lapsecast.sources.fingerprints import files_fingerprint, rows_fingerprint
from lapsecast.sources.outputs import write_output
from tests.support import assert_same_rows, make_df, to_sorted_tuples


def write_part(path, start_id=0, flipped=False):
    ids = np.arange(start_id, start_id + 60)
    labels = (ids % 10 + ids % 3 > 7) != flipped
    pdf = pd.DataFrame(
        {"id": ids, "x": ids % 10, "z": ids % 7, "y": labels.astype(int)}
    )
    path.parent.mkdir(exist_ok=True)
    pdf.to_csv(path, index=False) if path.suffix == ".csv" else pdf.to_parquet(path)


def make_config(tmp_path, file_format="parquet", **overrides):
    write_part(tmp_path / f"input.{file_format}" / f"a.{file_format}")
    paths = {
        "input_path": str(tmp_path / f"input.{file_format}"),
        "output_dir": str(tmp_path / "runs"),
    }
    defaults = {
        "input_kind": "feature_table",
        "target": "y",
        "keys": ["id"],
        "models": {"tree": {"max_depth": 1}},
    }
    return parse_config(
        {
            "name": "run",
            "k_bp": [1000],
            "rank_at_bp": 1000,
            **paths,
            **defaults,
            **overrides,
        }
    )


def get_file_mtimes(directory):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


@pytest.fixture
def fitted(monkeypatch):
    """Record the names of the models fitted during a test."""
    names, fit_one = [], training._fit_one
    monkeypatch.setattr(
        training, "_fit_one", lambda *args: names.append(args[1].name) or fit_one(*args)
    )
    return names


def test_resumed_grid_skips_completed_fits_and_refits_partially_saved_model(
    spark, tmp_path, fitted, monkeypatch
):
    grid = {
        "forest": {"n_estimators": [2, 4], "max_depth": 2},
        "tree": {"max_depth": [1, 2]},
        "logistic": {},
    }
    config = make_config(tmp_path, models=grid)
    original_write = Classifier.write
    with pytest.raises(FitLimitReached, match="lacks 4 of 5 fits"):
        execute_run(spark, config, max_fits=1)
    with monkeypatch.context() as patch:
        patch.setattr(
            forest_parts,
            "grow_trees",
            lambda *_: pytest.fail("a stored part was grown again"),
        )
        with pytest.raises(FitLimitReached, match="lacks 1 of 5 fits"):
            execute_run(spark, config, max_fits=3)
        patch.setattr(Classifier, "write", lambda *args: original_write(*args) or 1 / 0)
        with pytest.raises(ZeroDivisionError):
            execute_run(spark, config)
    (run_dir,) = Path(config.output_dir).glob("run-2*")
    saved_mtimes = get_file_mtimes(run_dir / "models")
    assert find_latest_run(spark, config.output_dir, "run") is None and not list(
        run_dir.glob("evaluations")
    )

    run = execute_run(spark, config)
    assert (
        run.folder == str(run_dir)
        and saved_mtimes.items() < get_file_mtimes(run_dir / "models").items()
    )
    assert sorted(fitted) == sorted(
        [*(spec.name for spec in config.models), "logistic"]
    )
    attempt_by_model = dict(
        to_sorted_tuples(run.table("evaluations").select("model_name", "fitted_in"))
    )
    assert [attempt_by_model[spec.name] for spec in config.models] == [1, 2, 2, 2, 4]
    uninterrupted_run = execute_run(spark, config)
    assert uninterrupted_run.folder != run.folder
    assert_same_rows(run.table("scores"), uninterrupted_run.table("scores"))


def test_interrupted_run_is_not_resumed_when_input_rows_change(spark, tmp_path, fitted):
    config = make_config(
        tmp_path, models={"tree": {"max_depth": 1, "criterion": ["gini", "entropy"]}}
    )
    df = spark.read.parquet(config.input_path)
    for source_df in (df, df.repartition(3), df.withColumn("y", 1 - df.y)):
        with pytest.raises(FitLimitReached):
            execute_run(spark, config, source_df, max_fits=int(source_df is df))
    run = execute_run(spark, config, df.withColumn("y", 1 - df.y))
    assert len(list(Path(config.output_dir).glob("run-2*"))) == 2 and len(fitted) == 3
    assert not run.has_settings(config)


@pytest.mark.parametrize("kind", ["csv", "parquet"])
def test_run_is_reused_until_input_files_or_config_change(
    spark, tmp_path, fitted, kind
):
    config = make_config(tmp_path, kind)
    input_dir = tmp_path / f"input.{kind}"
    first_run = refresh_run(spark, config)
    mtimes = get_file_mtimes(config.output_dir)
    assert (
        refresh_run(spark, config) == replace(first_run, reused=True)
        and get_file_mtimes(config.output_dir) == mtimes
    )
    assert not first_run.has_settings(
        replace(config, models=expand_grid({"tree": {"max_depth": 2}}))
    )

    write_part(input_dir / f"a.{kind}", flipped=True)
    second_run = refresh_run(spark, config)
    positive_counts = [
        run.table("evaluations").first().train_positives
        for run in (first_run, second_run)
    ]
    assert not second_run.reused and second_run == find_latest_run(
        spark, config.output_dir, "run"
    )
    assert sum(positive_counts) == 60 != 2 * positive_counts[0] and len(fitted) == 2


def test_compare_rows_detects_content_change_with_identical_file_metadata(
    spark, tmp_path
):
    config = make_config(tmp_path, "csv", compare_rows=True)
    csv_path = tmp_path / "input.csv" / "a.csv"
    run = refresh_run(spark, config)
    old_stat = csv_path.stat()
    fingerprint = files_fingerprint(spark, config.input_path)
    assert run.has_settings(config)
    write_part(csv_path, flipped=True)
    os.utime(csv_path, ns=(old_stat.st_atime_ns, old_stat.st_mtime_ns))
    assert files_fingerprint(
        spark, config.input_path
    ) == fingerprint and not run.has_settings(config)


def test_files_fingerprint_detects_added_removed_and_rewritten_files(spark, tmp_path):
    input_dir, fingerprints = tmp_path / "input", []
    changes = [
        lambda: write_part(input_dir / "a.csv"),
        lambda: write_part(input_dir / "b.csv", 60),
        lambda: (input_dir / "a.csv").unlink(),
        lambda: write_part(input_dir / "b.csv", 60, flipped=True),
        lambda: write_output(spark.range(3), str(input_dir)),
        lambda: write_output(spark.range(3), str(input_dir)),
    ]
    for apply_change in changes:
        apply_change()
        fingerprints.append(files_fingerprint(spark, str(input_dir)))
    assert (
        len(set(fingerprints)) == len(changes)
        and files_fingerprint(spark, str(input_dir)) == fingerprints[-1]
    )


def test_rows_fingerprint_ignores_only_row_order(spark):
    tables = [
        [(1, None), (2, 3)],
        [(2, 3), (1, None)],
        [(None, 1), (2, 3)],
        [(1, None), (2, 3), (2, 3)],
        [],
    ]
    fingerprints = [
        make_df(spark, "a int, b int", rows)
        .agg(rows_fingerprint(["a", "b"]))
        .first()[0]
        for rows in tables
    ]
    assert fingerprints[0] == fingerprints[1] and len(set(fingerprints)) == 4


def test_selection_grid_fits_all_supported_models(spark, tmp_path):
    config = replace(make_config(tmp_path), models=load_config("selection").models)
    evaluations = execute_run(spark, config).table("evaluations").collect()
    assert {spec.family for spec in config.models} == set(FAMILIES) and len(
        evaluations
    ) == 45
    assert [row.model_name for row in evaluations if row.status != "fitted"] == [
        "boosting-learning_rate2.0"
    ]
    low_auc_models = {
        row.model_name
        for row in evaluations
        if row.status == "fitted" and row.roc_auc < 0.8
    }
    # The strongest L1 penalty zeroes all coefficients, and KNN with k=100 averages over all 60 rows.
    assert low_auc_models == {"logistic-C0.01-penaltyl1", "knn-n_neighbors100"}
