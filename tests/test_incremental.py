"""Tests that streams and incremental loads handle crashes, late-arriving records and duplicate deliveries."""

import json
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from lapsecast.models.classifier import Classifier
from lapsecast.operators.records import license_records
from lapsecast.operators.tracts import TractLocator
from lapsecast.plans import history
from lapsecast.plans.audit import train_and_save_tree
from lapsecast.sources.keyed_table import KeyedTable
from lapsecast.sources.tables import load_table
from lapsecast.streaming.files import FileStreamSource
from lapsecast.streaming.label_refresh import IncrementalPanel
from lapsecast.streaming.lifespans import lifespan_table, track_lifespans
from lapsecast.streaming.monitor import calibration_table, track_calibration
from lapsecast.streaming.scoring import start_scoring_stream, read_streamed_scores
from lapsecast.streaming.tract_counts import track_tract_counts, tract_count_table
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    make_license_row,
    read_rows,
    to_sorted_tuples,
)


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return FileStreamSource(
        str(tmp_path / "inbox"), files_per_batch=1, state_partitions=2
    )


def deliver(source, file_stem, table_name, rows):
    pq.write_table(
        make_arrow_table(table_name, rows), f"{source.path}/{file_stem}.parquet"
    )


def await_streams(*queries):
    for query in queries:
        query.awaitTermination()


def crash_at_upsert(patch, after_writing):
    original_upsert = KeyedTable.upsert

    def failing_upsert(table, changes, batch):
        if after_writing:
            original_upsert(table, changes, batch)
        raise InterruptedError("simulated stop")

    patch.setattr(KeyedTable, "upsert", failing_upsert)


def make_score_row(score, outcome, run_id="r", model_name="m", day=1):
    run_metadata = {
        "run_id": run_id,
        "run_name": "nightly",
        "model_name": model_name,
        "started_at": datetime(2019, 1, day),
    }
    return {
        **run_metadata,
        "split_index": 1,
        "account_number": 1,
        "site_number": 1,
        "score": score,
        "outcome": outcome,
    }


def test_lifespans_deduplicate_records_and_use_latest_status_by_date(
    spark, inbox, tmp_path
):
    latest_row = make_license_row(2, 1, "1/1/15", license_status=None)
    invalid_date_row = make_license_row(9, 1, "pending")
    deliver(
        inbox,
        "a",
        "licenses",
        [
            latest_row,
            invalid_date_row,
            make_license_row(5, 2, "1/1/12", license_status="AAI"),
        ],
    )
    await_streams(*track_lifespans(spark, inbox, str(tmp_path)))
    deliver(
        inbox,
        "b",
        "licenses",
        [
            latest_row,
            invalid_date_row,
            make_license_row(1, 1, "1/1/03", license_status="REV"),
        ],
    )
    await_streams(*track_lifespans(spark, inbox, str(tmp_path)))

    assert to_sorted_tuples(
        lifespan_table(spark, str(tmp_path)).read().drop("site_number", "last_expiry")
    ) == [
        (1, 2, date(2003, 1, 1), date(2015, 1, 1), None),
        (2, 1, date(2012, 1, 1), date(2012, 1, 1), "AAI"),
    ]
    assert to_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/quarantine").select("license_id", "date_issued")
    ) == [(9, "pending")]
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


@pytest.mark.parametrize("after_writing", [False, True])
def test_tract_counts_recover_from_mid_batch_crash(
    spark, inbox, tmp_path, monkeypatch, after_writing
):
    geometry = json.dumps(
        {"type": "Polygon", "coordinates": [[[0, 0], [4, 0], [0, 4], [0, 0]]]}
    )
    geoid_fields = {"state_fips": "0", "county_fips": "1", "tract_code": "2"}
    shapes = make_arrow_table(
        "tract_shapes",
        [{"feature_id": 1, "vintage": 2010, "geometry_json": geometry, **geoid_fields}],
    )
    locator = TractLocator(spark.createDataFrame(shapes), [2010])
    point_in_tract = {"latitude": 1.0, "longitude": 1.0}
    first_row = make_license_row(
        1, 1, "3/9/10", application_type="ISSUE", **point_in_tract
    )

    deliver(inbox, "a", "licenses", [first_row, make_license_row(2, 1, "5/5/15")])
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="simulated stop"
    ):
        crash_at_upsert(patch, after_writing)
        await_streams(track_tract_counts(spark, inbox, locator, str(tmp_path)))
    deliver(
        inbox,
        "b",
        "licenses",
        [
            first_row,
            make_license_row(
                3, 1, "3/31/10", application_type="RENEW", **point_in_tract
            ),
        ],
    )
    await_streams(track_tract_counts(spark, inbox, locator, str(tmp_path)))

    counts = to_sorted_tuples(tract_count_table(spark, str(tmp_path)).read())
    assert counts == [
        ("012", date(2010, 3, 1), 2, 1, 1),
        ("none", date(2015, 5, 1), 1, 0, 0),
    ]


def test_calibration_monitor_is_idempotent_on_batch_replay(
    spark, inbox, tmp_path, monkeypatch
):
    deliver(
        inbox,
        "a",
        "run_scores",
        [
            make_score_row(0.95, 1),
            make_score_row(-2.0, None),
            make_score_row(float("nan"), 0),
        ],
    )
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="simulated stop"
    ):
        crash_at_upsert(patch, after_writing=True)
        await_streams(track_calibration(spark, inbox, str(tmp_path)))
    deliver(inbox, "b", "run_scores", [make_score_row(1.05, 0)])
    await_streams(track_calibration(spark, inbox, str(tmp_path)))

    score_bins = to_sorted_tuples(
        calibration_table(spark, str(tmp_path))
        .read()
        .drop("run_id", "model_name", "split_index")
    )
    assert score_bins == [
        (-1, 1, 1, 0, 0, None),
        (0, 1, 0, 0, None, -2),
        (9, 2, 2, 1, 0.5, 1),
    ]


def test_streamed_scores_equal_batch_scores(spark, inbox, awkward_dir, tmp_path):
    features_df = load_table(spark, awkward_dir, "saved_features")
    rows = read_rows(awkward_dir, "saved_features")
    model_path = str(tmp_path / "model")
    assert train_and_save_tree(features_df, 2013, 3, model_path)
    for offset in (0, 1):
        deliver(inbox, str(offset), "saved_features", rows[offset::2])
        await_streams(
            start_scoring_stream(
                spark, inbox, model_path, str(tmp_path), after_year=2013
            )
        )
    streamed_df = read_streamed_scores(spark, str(tmp_path))
    batch_df = Classifier.load(spark, model_path).score(
        features_df.where("panel_year > 2013")
    )
    assert_same_rows(streamed_df, batch_df.select(streamed_df.columns))


def test_late_renewal_clears_failure_label(spark, tmp_path, monkeypatch):
    def make_records(*account_years):
        rows = [
            make_license_row(account * year, account, f"1/1/{year}")
            for account, year in account_years
        ]
        return license_records(
            spark.createDataFrame(make_arrow_table("licenses", rows))
        )

    panel = IncrementalPanel(spark, str(tmp_path))
    panel.merge(make_records((1, 2012), (2, 2013), (3, 2015)), 2015)
    rows_before_crash = to_sorted_tuples(panel.read())
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        crash_at_upsert(patch, after_writing=False)
        panel.merge(make_records((1, 2016)), 2016)
    assert (
        to_sorted_tuples(panel.read()) == rows_before_crash
        and (1, 1, 2013, 1, 1, 2015, 2015) in rows_before_crash
    )

    for _ in range(2):
        panel.merge(make_records((1, 2016)), 2016)
    assert to_sorted_tuples(panel.read().drop("site_number", "num_sites")) == [
        (1, 2012, 0, 2015, 2015),
        (1, 2013, 0, 2015, 2016),
        (1, 2014, 0, 2016, 2016),
        (2, 2013, 0, 2015, 2015),
        (2, 2014, 1, 2016, 2016),
    ]


def test_only_newer_run_replaces_latest(spark, tmp_path, monkeypatch):
    def make_run_scores(run_id, model_name, day):
        rows = [
            make_score_row(score, int(score), run_id, model_name, day)
            for score in (0.0, 1.0)
        ]
        return spark.createDataFrame(make_arrow_table("run_scores", rows))

    def simulate_crash(*_):
        raise InterruptedError

    run_history = history.RunHistory(spark, str(tmp_path))
    for scores_df in (
        make_run_scores("second", "tree", 2),
        make_run_scores("first", "svm", 1),
        make_run_scores("second", "tree", 2),
    ):
        run_history.publish(scores_df)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(history, "score_steps", simulate_crash)
        run_history.publish(make_run_scores("third", "knn", 3))
    assert to_sorted_tuples(run_history.latest()) == [
        ("nightly", "tree", 1, "second", 2, 1, 1, 1.0)
    ]

    run_history.publish(make_run_scores("third", "knn", 3))
    assert to_sorted_tuples(run_history.latest()) == [
        ("nightly", "knn", 1, "third", 3, 1, 1, 1.0)
    ]
    assert to_sorted_tuples(run_history.evaluations().select("run_id")) == [
        ("first",),
        ("second",),
        ("third",),
    ]
