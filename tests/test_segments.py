from pathlib import Path

import pytest

from lapsecast.plans.history import RunHistory
from lapsecast.sources import filesystem
from lapsecast.sources.outputs import write_output
from lapsecast.sources.segments import SegmentLog
from tests.support import make_arrow_table, to_sorted_tuples


def read_lines(folders):
    return [
        line
        for folder in folders
        for line in Path(folder, "lines").read_text().splitlines()
    ]


def deliver(log, line, base_snapshot=None):
    """Append a line to the log and return the number of lines written, including compaction rewrites."""
    with log.deliver(base_snapshot or log.snapshot(), last=line) as (
        folder,
        folders_to_compact,
    ):
        lines = [*read_lines(folders_to_compact), line]
        Path(folder).mkdir(parents=True)
        Path(folder, "lines").write_text("\n".join(lines))
    return len(lines)


def test_read_after_many_commits_avoids_listing_and_opens_few_segments(
    spark, tmp_path, monkeypatch
):
    log = SegmentLog(spark, str(tmp_path), max_segments=8)
    lines = [f"line {i:03}" for i in range(200)]
    lines_written = sum(deliver(log, line) for line in lines)
    assert len(log.superseded_folders()) + len(log.snapshot().folders) == 200

    checked_paths = []
    original_exists = filesystem.exists
    monkeypatch.setattr(
        filesystem, "list_names", lambda *_: pytest.fail("a read listed the store")
    )
    monkeypatch.setattr(
        filesystem,
        "exists",
        lambda spark, path: checked_paths.append(path) or original_exists(spark, path),
    )
    snapshot = log.snapshot()
    assert read_lines(snapshot.folders) == lines and snapshot.notes == {
        "last": "line 199"
    }
    assert (
        len(snapshot.folders) <= 8
        and len(checked_paths) <= 16
        and lines_written < 5 * len(lines)
    )


def test_interrupted_and_conflicting_commits_leave_log_unchanged(spark, tmp_path):
    log = SegmentLog(spark, str(tmp_path))
    deliver(log, "first")
    with pytest.raises(InterruptedError), log.deliver(log.snapshot()):
        raise InterruptedError
    # Simulate a truncated manifest left by an interrupted writer.
    (tmp_path / "_manifests" / "00000002.json").write_text('{"segm')
    stale_snapshot = log.snapshot()
    deliver(log, "second")
    with pytest.raises(Exception, match="already exists"):
        deliver(log, "too late", stale_snapshot)
    assert read_lines(stale_snapshot.folders) == ["first"] and read_lines(
        log.snapshot().folders
    ) == ["first", "second"]


def test_snapshot_rejects_versioned_output_without_manifests(spark, tmp_path):
    write_output(spark.range(1), str(tmp_path))
    with pytest.raises(ValueError, match="no manifests"):
        SegmentLog(spark, str(tmp_path)).snapshot()


def test_history_compaction_preserves_all_runs(spark, tmp_path):
    history = RunHistory(spark, str(tmp_path), max_segments=2)
    for run_index, name in enumerate("abaa"):
        run = dict(
            run_id=f"run {run_index}",
            run_name=name,
            started_at=run_index % 3,
            model_name="m",
            split_index=1,
        )
        rows = [
            {
                **run,
                "account_number": i,
                "site_number": 1,
                "score": float(i),
                "outcome": i,
            }
            for i in (0, 1)
        ]
        history.publish(spark.createDataFrame(make_arrow_table("run_scores", rows)))
    assert to_sorted_tuples(history.evaluations().select("run_id")) == [
        (f"run {run_index}",) for run_index in range(4)
    ]
    assert to_sorted_tuples(
        history.latest().select("run_name", "run_id", "runs_seen")
    ) == [("a", "run 2", 3), ("b", "run 1", 1)]
    assert len({Path(file).parent for file in history.evaluations().inputFiles()}) <= 2
