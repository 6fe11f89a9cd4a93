import json
from dataclasses import replace
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
import yaml

from lapsecast import cli
from lapsecast.config import parse_config
from lapsecast.plans import history, runs
from lapsecast.plans.features_sql import SCORING_FEATURES, SPLIT_FEATURE_SETS
from lapsecast.sources.filesystem import list_names
from lapsecast.sources.outputs import read_output
from tests.support import sample_dir, run_duckdb_sql, to_sorted_tuples

SITE = ["account_number", "site_number"]


def to_pandas(df):
    return df.toArrow().to_pandas()


@pytest.fixture(scope="module")
def data_dir():
    return sample_dir("sf0.01")


@pytest.fixture(scope="module")
def output(tmp_path_factory):
    return str(tmp_path_factory.mktemp("runs"))


@pytest.fixture(scope="module")
def feature_sets(data_dir):
    return run_duckdb_sql(SPLIT_FEATURE_SETS, data_dir).to_pandas().query("is_complete")


def compute_stump_scores(classifier, train_pdf, scoring_pdf):
    """Score each row with the training positive rate on its side of the stump's split."""
    column = classifier.encoder.input_names[classifier.model.position]
    threshold = classifier.model.threshold
    return (scoring_pdf[column].fillna(0) > threshold).map(
        train_pdf.groupby(train_pdf[column] > threshold).not_renewed_2yrs.mean()
    )


@pytest.fixture
def table_settings(tmp_path):
    """Return run settings for a small CSV table with a string label and no key column."""
    pdf = pd.DataFrame({"length": np.arange(60.0), "width": np.arange(60) % 7})
    pdf.assign(kind=np.where(pdf.length < 20, "short", "long")).to_csv(
        tmp_path / "table.csv", index=False
    )
    return {
        "name": "first",
        "input_path": str(tmp_path / "table.csv"),
        "output_dir": str(tmp_path / "out"),
        "input_kind": "feature_table",
        "target": "kind",
        "positive_label": "short",
        "models": {"DecisionTreeClassifier": {"max_depth": [1]}},
    }


def test_interrupted_batch_resumes_without_publishing_partial_run(
    spark, table_settings, monkeypatch
):
    configs = [parse_config({**table_settings, "name": name}) for name in "ab"]
    output_dir = table_settings["output_dir"]

    def raise_interrupted(*_, **__):
        raise InterruptedError

    batch = runs.run_batch(spark, configs)
    first_run = next(batch)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(runs, "rank_models", raise_interrupted)
        next(batch)
    assert (
        list(Path(output_dir).glob("b-2*/scores"))
        and runs.find_latest_run(spark, output_dir, "b") is None
    )

    evaluations_df = runs.batch_evaluations(spark, configs).drop("model_name")
    assert to_sorted_tuples(evaluations_df) == [
        ("a", 60, 60, 20, 1.0),
        ("b", 60, 60, 20, 1.0),
    ]
    assert [str(folder) for folder in Path(output_dir).glob("a-2*")] == [
        first_run.folder
    ]
    assert not first_run.has_settings(replace(configs[0], rank_by="recall"))


def test_combines_batch_evaluations(spark, table_settings):
    run_names = ["grid-1", "grid-3", "other-2"]
    output_dir = table_settings["output_dir"]
    list(
        runs.run_batch(
            spark,
            [parse_config({**table_settings, "name": name}) for name in run_names],
        )
    )
    Path(output_dir, "grid-2-LATEST", "v00000001-00000000").mkdir(parents=True)
    best_df = history.combine_evaluations(
        spark, output_dir, "grid-{}", output_dir=output_dir
    ).drop("model_name")
    assert to_sorted_tuples(best_df) == [(5, 1, 2, 0), (500, 1, 2, 3 / 20)]
    leaderboard_df = (
        history.leaderboard(spark, output_dir, "grid-{}")
        .where("k_bp = 500")
        .drop("model_name", "k_bp")
    )
    assert to_sorted_tuples(leaderboard_df) == [
        (name, 60, 20, 3, 3, 3 / 20, 1, 3 / 20, 1) for name in run_names[:2]
    ]
    assert read_output(spark, f"{output_dir}/combined_evaluations").count() == 2


def test_cli_runs_config_and_job(spark, table_settings, awkward_dir, tmp_path, capsys):
    (tmp_path / "run.yml").write_text(
        yaml.safe_dump({**table_settings, "summarize": True})
    )
    cli.main(["run", str(tmp_path / "run.yml")])
    assert "DecisionTreeClass" in capsys.readouterr().out
    run = runs.find_latest_run(spark, table_settings["output_dir"], "first")
    assert (run.table("summary").count(), run.table("correlations").count()) == (2, 4)

    cli.main(["job", "census.annual_macro_series", awkward_dir, str(tmp_path)])
    assert read_output(spark, f"{tmp_path}/annual_macro_series_result").count() == 17


def test_error_lists_missing_input_columns(spark, table_settings):
    with pytest.raises(ValueError, match="lacks the columns height"):
        runs.execute_run(
            spark, parse_config({**table_settings, "features": ["length", "height"]})
        )
