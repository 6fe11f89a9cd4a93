"""Run tracking: evaluation history and comparisons across a series of runs."""

from collections.abc import Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from lapsecast.config import FEATURE_TABLE, RunConfig
from lapsecast.functions.numbers import BASIS_POINTS, ratio_or_zero, integer_divide
from lapsecast.functions.text import folder_name
from lapsecast.models.grid import expand_grid
from lapsecast.operators.joins import salted_lookup_join, union_by_name
from lapsecast.operators.metrics import (
    SCORING_SET_KEY,
    area_under_roc,
    unpivot_metrics,
    metrics_in_top,
    rank_models,
    score_steps,
    pivot_metrics,
)
from lapsecast.operators.records import SITE
from lapsecast.operators.splits import build_year_splits
from lapsecast.plans.classifiers import COSTS
from lapsecast.plans.runs import execute_run, find_latest_run
from lapsecast.session import run_in_parallel
from lapsecast.sources.outputs import (
    find_current_version,
    resolve_output_dir,
    read_files,
    read_output,
    write_files,
    write_output,
)
from lapsecast.sources.schemas import SAVED_FEATURE_COLUMNS
from lapsecast.sources.segments import SegmentLog
from lapsecast.sources.tables import load_table
from lapsecast.sources.workspace import leaves_no_tables, materialize, temporary_tables

RUN_NUMBERS = range(1, 8)
COMPARISON_CUTOFFS_BP = (5, 500)


def _extract_runs(scores: DataFrame) -> DataFrame:
    runs = scores.groupBy("run_name", "run_id").agg(
        F.max("started_at").alias("started_at")
    )
    return runs.withColumn("runs_seen", lit(1).cast("bigint"))


def _latest_run_per_name(runs: DataFrame) -> DataFrame:
    latest = F.max(struct("started_at", "run_id")).alias("latest")
    latest_by_name = runs.groupBy("run_name").agg(
        latest, F.sum("runs_seen").alias("runs_seen")
    )
    return latest_by_name.select("run_name", "latest.*", "runs_seen")


def latest_runs(scores: DataFrame) -> DataFrame:
    """Return the most recently started ``run_id`` for each ``run_name``."""
    return _latest_run_per_name(_extract_runs(scores)).select("run_name", "run_id")


class RunHistory:
    """History of ROC-AUC evaluations for all runs, with a separate table for the latest run per name.

    Each batch appends its new runs and incrementally updates the previous batch's latest table. Both changes are
    committed atomically, so a batch that fails partway has no effect. The history is stored in at most
    ``max_segments`` directories.
    """

    def __init__(self, spark: SparkSession, path: str, max_segments: int = 16):
        self._spark = spark
        self._log = SegmentLog(spark, path, max_segments)

    def publish(self, scores: DataFrame) -> None:
        """Evaluate and append the runs in a batch of scores, skipping existing runs. A run must not span batches."""
        snapshot = self._log.snapshot()
        runs = _extract_runs(scores)
        metric_columns = ["positives", "negatives", "roc_auc"]
        last_segment = snapshot.folders[-1:]
        with temporary_tables(self._spark):
            if last_segment:
                runs = materialize(
                    runs.join(*self._read(snapshot.folders, "runs"), "run_id", "anti")
                )
                if runs.isEmpty():
                    return
                scores = salted_lookup_join(
                    scores, runs.select("run_id"), ["run_id"], SITE, "semi"
                )
            evaluations = materialize(
                area_under_roc(score_steps(scores, SCORING_SET_KEY), SCORING_SET_KEY)
            )
            with self._log.deliver(snapshot) as (segment_dir, segments_to_compact):
                write_files(
                    union_by_name([runs, *self._read(segments_to_compact, "runs")]),
                    f"{segment_dir}/runs",
                )
                write_files(
                    union_by_name(
                        [evaluations, *self._read(segments_to_compact, "evaluations")]
                    ),
                    f"{segment_dir}/evaluations",
                )
                latest_by_name = write_files(
                    _latest_run_per_name(
                        union_by_name([runs, *self._read(last_segment, "names")])
                    ),
                    f"{segment_dir}/names",
                )
                combined = union_by_name(
                    [evaluations, *self._read(last_segment, "latest")]
                )
                candidates = combined.select(
                    *SCORING_SET_KEY, *metric_columns
                ).distinct()
                columns = [
                    "run_name",
                    "model_name",
                    "split_index",
                    "run_id",
                    "runs_seen",
                    *metric_columns,
                ]
                write_files(
                    latest_by_name.join(candidates, "run_id").select(*columns),
                    f"{segment_dir}/latest",
                )

    def evaluations(self) -> DataFrame:
        """Return the evaluations of all published runs, without duplicates."""
        return union_by_name(self._read(self._segments(), "evaluations"))

    def latest(self) -> DataFrame:
        """Return the evaluations of the latest run per name, with the run count for that name."""
        return union_by_name(self._read(self._segments()[-1:], "latest"))

    def _segments(self) -> list[str]:
        if segments := self._log.snapshot().folders:
            return segments
        raise FileNotFoundError(f"nothing has been published to {self._log.path}")

    def _read(self, segments: Sequence[str], table_name: str) -> list[DataFrame]:
        """Read a table from all given segments in one scan. Return a one-item list, or ``[]`` for no segments."""
        schemas = (
            read_files(self._spark, f"{first_segment}/{table_name}").schema
            for first_segment in segments[:1]
        )
        return [
            self._spark.read.schema(schema).parquet(
                *(f"{segment}/{table_name}" for segment in segments)
            )
            for schema in schemas
        ]


def export_evaluations(scores: DataFrame, path: str) -> None:
    """Write an evaluation CSV for the latest run per name: one row per scoring set, one column per metric and k."""
    latest = materialize(latest_runs(scores))
    scores = salted_lookup_join(
        scores, latest.select("run_id"), ["run_id"], SITE, "semi"
    )
    metrics = metrics_in_top(scores, SCORING_SET_KEY, SITE)
    evaluations = latest.join(
        pivot_metrics(metrics, SCORING_SET_KEY), "run_id"
    ).withColumn("run", folder_name("run_name"))
    write_output(evaluations.repartition("run"), path, partition_by=["run"], csv=True)


def stack_evaluations(
    spark: SparkSession,
    path: str,
    name_pattern: str,
    numbers: Iterable[int] = RUN_NUMBERS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the evaluations of a numbered family of runs as one table, ``combined_evaluations``.

    ``path`` is the output folder in which the runs were published, or a table of :func:`export_evaluations`.
    ``name_pattern`` is like ``grid-{}``. Only each name's latest whole run is read; absent numbers are skipped.
    """
    run_names = [name_pattern.format(number) for number in numbers]
    if find_current_version(spark, path):
        run_filter = col("run").isin(
            *(folder_name(lit(name)) for name in run_names)
        ) & col("run_name").isin(run_names)
        combined = read_output(spark, path).where(run_filter).drop("run")
    elif runs := {
        name: run for name in run_names if (run := find_latest_run(spark, path, name))
    }:
        tables = {name: run.table("evaluations") for name, run in runs.items()}
        combined = union_by_name(
            table.select(lit(name).alias("run_name"), "*")
            for name, table in tables.items()
        )
    else:
        raise FileNotFoundError(
            f"no run named like {name_pattern} is published in {path}"
        )
    return write_output(
        combined,
        f"{resolve_output_dir(spark, output_dir)}/combined_evaluations",
        csv=True,
    )


def combine_evaluations(
    spark: SparkSession,
    evaluations_path: str,
    name_pattern: str,
    numbers: Iterable[int] = RUN_NUMBERS,
    output_dir: str | None = None,
    k_bp: Sequence[int] = COMPARISON_CUTOFFS_BP,
) -> DataFrame:
    """Union the evaluations of a numbered series of published or exported runs, and rank the models by mean recall."""
    combined = stack_evaluations(
        spark, evaluations_path, name_pattern, numbers, output_dir
    )
    recalls = unpivot_metrics(combined, ["model_name"], "recall", k_bp).fillna(
        {"model_name": ""}
    )
    top_models = rank_models(recalls, ["k_bp"], "recall")
    return top_models.select(
        "k_bp",
        "model_name",
        "model_rank",
        col("splits").alias("evaluations"),
        "mean_recall",
    )


def leaderboard(
    spark: SparkSession,
    runs_dir: str,
    name_pattern: str,
    k_bp: Sequence[int] = COMPARISON_CUTOFFS_BP,
) -> DataFrame:
    """Return metrics per cutoff for a series of published runs, with each model's mean recall and rank across runs.

    A model that could not be fitted is treated as having zero true positives.
    """
    combined = stack_evaluations(spark, runs_dir, name_pattern, output_dir=runs_dir)
    id_columns = ["run_name", "model_name", "test_rows", "test_positives", "roc_auc"]
    metrics = unpivot_metrics(combined, id_columns, "true_positives", k_bp).fillna(
        {"true_positives": 0}
    )
    metrics = metrics.withColumn(
        "recall", ratio_or_zero("true_positives", "test_positives")
    )
    model_ranks = rank_models(metrics, ["k_bp"], "recall", limit=combined.count()).drop(
        "splits"
    )
    flagged = integer_divide(col("test_rows") * col("k_bp"), BASIS_POINTS).alias(
        "flagged"
    )
    count_columns = ("test_rows", "test_positives", flagged, "true_positives")
    ranked = metrics.join(model_ranks, ["k_bp", "model_name"])
    return ranked.select(
        "run_name",
        "model_name",
        "k_bp",
        *count_columns,
        "recall",
        "roc_auc",
        "mean_recall",
        "model_rank",
    )


def svm_batch(data_dir: str, output_dir: str) -> list[RunConfig]:
    """Build configs for three SVM runs on the saved features, with test years 2015, 2014 and 2013."""
    return [
        RunConfig(
            name=f"svm-{number}",
            models=expand_grid({"svm": {"C": COSTS}}),
            input_path=f"{data_dir}/saved_features.parquet",
            output_dir=output_dir,
            input_kind=FEATURE_TABLE,
            keys=["row_id"],
            features=SAVED_FEATURE_COLUMNS,
            split_column="panel_year",
            splits=build_year_splits([2014 - number]),
        )
        for number in (1, 2, 3)
    ]


def batch_run_leaderboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the runs of :func:`svm_batch`, then build their :func:`leaderboard` from the published files alone."""
    output_path = resolve_output_dir(spark, output_dir)
    run_in_parallel(
        spark,
        [
            partial(execute_run, spark, config)
            for config in svm_batch(data_dir, output_path)
        ],
    )
    return leaderboard(spark, output_path, "svm-{}")


@leaves_no_tables
def combine_run_evaluations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    name_pattern: str = "grid-{}",
) -> DataFrame:
    """Export the evaluations of the stored scores, then call :func:`combine_evaluations` for one series of runs."""
    output_path = resolve_output_dir(spark, output_dir)
    export_evaluations(
        load_table(spark, data_dir, "run_scores"), f"{output_path}/evaluations"
    )
    return combine_evaluations(
        spark, f"{output_path}/evaluations", name_pattern, output_dir=output_path
    )
