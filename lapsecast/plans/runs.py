"""Modelling run pipeline: clean, split, build features, train, evaluate, rank and publish.

Each run writes to its own directory, ``<output_dir>/<name>-<run id>``::

    settings.json      the configuration, and fingerprints of the input and of the feature sets
    starts/            start time and metadata for each attempt
    models/            ledger of completed fits, by model name and split, and shared forest artifacts
    scores/            the score of every complete test row
    evaluations/       CSV with status, ROC-AUC and all metrics at k, per model and split
    precision_recall/  curve points, partitioned by model and split
    best_models/       CSV with the five best models
    test_sets/         with ``keep_test_sets``: each split's test features, for a later audit
    summary/, correlations/   with ``summarize``: CSV profiles of the cleaned input

``<output_dir>/<name>-LATEST`` is updated to point to the directory once all outputs are written. Until then,
``<name>-STARTED`` points to it so that a run with the same settings and data can resume there.
"""

import logging
import posixpath
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime, timezone
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    when,
)

import lapsecast
from lapsecast.config import LICENSE_RECORDS, RunConfig, load_config
from lapsecast.models.classifier import Classifier
from lapsecast.models.grid import ModelSpec
from lapsecast.models.ledger import FitLedger
from lapsecast.models.pool import run_jobs
from lapsecast.models.training import (
    FIT_SCHEMA,
    FitResult,
    drop_incomplete_rows,
    fit_grid,
    build_fit_jobs,
    requires_feature_vectors,
    score_encoded,
    score_classifiers,
)
from lapsecast.models.vectors import TrainingSet, build_training_set
from lapsecast.operators.enrichment import clean_joined_records
from lapsecast.operators.generators import FeatureGenerator
from lapsecast.operators.joins import union_by_name
from lapsecast.operators.metrics import (
    area_under_roc,
    metrics_in_top,
    precision_recall_curve,
    rank_models,
    score_steps,
    pivot_metrics,
)
from lapsecast.operators.panel import PANEL_KEY
from lapsecast.operators.profiling import correlations, numeric_columns, summarize
from lapsecast.operators.splits import (
    SET_KEY,
    TEST,
    TRAIN,
    assign_splits,
    filter_split_set,
)
from lapsecast.operators.transforms import Step, apply_steps
from lapsecast.session import run_in_parallel
from lapsecast.sources import filesystem
from lapsecast.sources.fingerprints import (
    files_fingerprint,
    rows_fingerprint,
    settings_fingerprint,
)
from lapsecast.sources.outputs import (
    iter_complete_versions,
    find_current_version,
    finalize_files,
    new_version,
    resolve_output_dir,
    write_output,
)
from lapsecast.sources.tables import open_table, create_small_table
from lapsecast.sources.workspace import materialize, temporary_tables

log = logging.getLogger(__name__)

MODEL_AND_SPLIT = ["model_name", "split_index"]
_FITS_SCHEMA = f"split_index int, split_name string, {FIT_SCHEMA}, fitted_in int, test_rows bigint, test_positives bigint"
_EMPTY_SET_COUNTS = Row(rows=0, positives=0)

FeatureSetTransform = Callable[..., DataFrame]
ScoringRule = Callable[[Classifier, DataFrame], DataFrame]


class FitLimitReached(Exception):
    """Raised when a run reaches ``max_fits`` before completing its model grid."""


@dataclass(frozen=True)
class Plugins:
    """User-defined steps that extend a run.

    ``cleaning`` steps transform the full input table before it is split. ``generators`` add
    business-year features (see :mod:`lapsecast.operators.generators`). ``transformations`` are called as
    ``step(df, by=columns)`` on the built feature sets, where the ``by`` columns identify each set; any columns
    they add become features. ``scoring`` maps a model family to a function ``(classifier, df)`` that adds
    the ``score`` column, overriding the classifier's default scoring.
    """

    cleaning: Sequence[Step] = ()
    generators: Sequence[FeatureGenerator] = ()
    transformations: Sequence[FeatureSetTransform] = ()
    scoring: Mapping[str, ScoringRule] = field(default_factory=dict)


@dataclass(frozen=True)
class FeatureSets:
    """A run's train and test sets (complete rows only), with their key, feature and target column names."""

    rows: DataFrame
    keys: Sequence[str]
    features: Sequence[str]
    target: str

    def fit(self, split_index: int, specs: Sequence[ModelSpec]) -> list[FitResult]:
        """Fit models on the training set of a split."""
        return fit_grid(
            filter_split_set(self.rows, split_index, TRAIN),
            specs,
            self.features,
            self.target,
            self.keys,
        )

    def test_rows(self, split_index: int) -> DataFrame:
        """Return the test set of a split."""
        return filter_split_set(self.rows, split_index, TEST)

    def figures(self) -> dict[tuple[int, str], Row]:
        """Compute ``rows``, ``positives`` and ``fingerprint`` for each non-empty set, keyed by split and role."""
        # Cast doubles to float so that order-dependent rounding in computed means does not change the fingerprint.
        dtypes = dict(self.rows.dtypes)
        columns = [*self.keys, self.target, *self.features]
        fingerprint_cols = [
            col(name).cast("float") if dtypes[name] == "double" else name
            for name in columns
        ]
        stats_df = self.rows.groupBy(*SET_KEY).agg(
            count("*").alias("rows"),
            count_if(col(self.target) == 1).alias("positives"),
            rows_fingerprint(fingerprint_cols).alias("fingerprint"),
        )
        return {(row.split_index, row.set_role): row for row in stats_df.collect()}


@dataclass(frozen=True)
class Run:
    """Handle to a run's output directory. ``reused`` is True if :func:`refresh_run` found it up to date."""

    spark: SparkSession
    folder: str
    reused: bool = False

    @property
    def ledger(self) -> FitLedger:
        return FitLedger(self.spark, f"{self.folder}/models")

    def settings(self) -> dict[str, Any]:
        """Read the run's stored configuration and data fingerprints."""
        return filesystem.read_json(self.spark, f"{self.folder}/settings.json")

    def table(self, name: str) -> DataFrame:
        """Read one of the run's output tables, such as ``scores`` or ``evaluations``."""
        return open_table(self.spark, f"{self.folder}/{name}")

    def model_path(self, model_name: str, split_index: int) -> str:
        """Return the path of a fitted model, for use with :meth:`Classifier.load`."""
        return self.ledger.model_path(model_name, split_index)

    def classifier(
        self, model_name: str | None = None, split_index: int = 1
    ) -> Classifier | None:
        """Load a model by name, defaulting to the run's best. Return None if it could not be fitted on the split."""
        evaluations_df = self.table("evaluations").where(
            col("split_index") == split_index
        )
        statuses = dict(evaluations_df.select("model_name", "status").collect())
        best_model = self.table("best_models").where(col("model_rank") == 1).first()
        name = model_name or (
            best_model.model_name if best_model else min(statuses, default=None)
        )
        if name not in statuses:
            raise ValueError(
                f"{self.folder} has no model {name!r} for split {split_index}"
            )
        return (
            self.ledger.classifier(name, split_index)
            if statuses[name] == "fitted"
            else None
        )

    def test_set_path(self, split_index: int) -> str:
        """Return the path of a split's test set, which is only written if ``keep_test_sets`` is enabled."""
        return f"{self.folder}/test_sets/split-{split_index}"

    def has_settings(self, config: RunConfig) -> bool:
        """Return whether the run used this configuration without plugins, and its input is unchanged."""
        stored = self.settings()
        expected = _build_run_settings(
            config, Plugins(), _input_fingerprint(self.spark, config)
        )
        return expected["input"] is not None and _settings_match(stored, expected)


def _input_fingerprint(
    spark: SparkSession, config: RunConfig, source: DataFrame | str | None = None
) -> dict | None:
    """Fingerprint the input. Return None for a DataFrame source, which cannot be checked for changes later."""
    path = config.input_path if source is None else source
    if not isinstance(path, str):
        return None
    fingerprint = {"files": files_fingerprint(spark, path)}
    if config.compare_rows:
        input_df = open_table(spark, path)
        fingerprint |= {
            "columns": input_df.columns,
            "rows": input_df.agg(rows_fingerprint(input_df.columns)).first()[0],
        }
    return fingerprint


def _build_run_settings(
    config: RunConfig, plugins: Plugins, input_fingerprint: dict | None
) -> dict[str, Any]:
    return {
        "config": asdict(config),
        "has_plugins": plugins != Plugins(),
        "input": input_fingerprint,
    }


def _settings_match(stored: Mapping[str, Any], expected: Mapping[str, Any]) -> bool:
    return settings_fingerprint(
        {name: stored.get(name) for name in expected}
    ) == settings_fingerprint(expected)


def execute_run(
    spark: SparkSession,
    config: RunConfig | str,
    source: DataFrame | str | None = None,
    plugins: Plugins = Plugins(),
    max_fits: int | None = None,
) -> Run:
    """Execute and publish a run. ``source``, a DataFrame or a path, overrides ``input_path``.

    If the previous run with this name was interrupted and had the same settings and data, its fits are reused.
    Raises :class:`FitLimitReached` if fits remain after ``max_fits``, so a grid can be trained incrementally.
    """
    config = load_config(config)
    # Fingerprint the input before reading it, so the next run detects any changes made during this one.
    fingerprint = _input_fingerprint(spark, config, source)
    with temporary_tables(spark):
        input_df = load_cleaned_input(spark, config, source, plugins)
        return run_on_feature_sets(
            config,
            build_feature_sets(input_df, config, plugins),
            plugins,
            input_df,
            fingerprint,
            max_fits,
        )


def refresh_run(
    spark: SparkSession, config: RunConfig | str, max_fits: int | None = None
) -> Run:
    """Return the published run for a configuration, rerunning it if the settings or input files have changed."""
    config = load_config(config)
    latest_run = config.output_dir and find_latest_run(
        spark, config.output_dir, config.name
    )
    if latest_run and latest_run.has_settings(config):
        log.info("%s is current", latest_run.folder)
        return replace(latest_run, reused=True)
    return execute_run(spark, config, max_fits=max_fits)


def run_on_feature_sets(
    config: RunConfig,
    sets: FeatureSets,
    plugins: Plugins = Plugins(),
    input_df: DataFrame | None = None,
    input_fingerprint: dict | None = None,
    max_fits: int | None = None,
) -> Run:
    """Fit, evaluate and publish a run from prebuilt feature sets. ``input_df`` is the optional input to profile."""
    spark = sets.rows.sparkSession
    set_stats = sets.figures()
    path_prefix = f"{resolve_output_dir(spark, config.output_dir)}/{config.name}"
    lineage = {
        "features": sets.features,
        "sets": sorted(set_stats.values()),
        "library_version": lapsecast.__version__,
    }
    run, attempt = _start(
        spark,
        path_prefix,
        {**_build_run_settings(config, plugins, input_fingerprint), **lineage},
        plugins,
    )

    with temporary_tables(spark):
        entries = _fit_pending_models(run, attempt, config, sets, set_stats, max_fits)
    with temporary_tables(spark):
        if config.summarize and input_df is not None:
            write_output(
                summarize(input_df, numeric_columns(input_df)),
                f"{run.folder}/summary",
                csv=True,
            )
            write_output(
                correlations(input_df, numeric_columns(input_df)),
                f"{run.folder}/correlations",
                csv=True,
            )
        for index in range(1, len(config.splits) + 1) if config.keep_test_sets else ():
            write_output(sets.test_rows(index), run.test_set_path(index))
        for entry in entries:
            split, test_stats = config.splits[entry["split_index"] - 1], set_stats.get(
                (entry["split_index"], TEST), _EMPTY_SET_COUNTS
            )
            entry.update(
                split_name=split.name,
                test_rows=test_stats.rows,
                test_positives=test_stats.positives,
            )
        scores_df = _write_scores(
            run, config, plugins, sets, entries
        ).withColumnRenamed(config.target, "outcome")
        _write_evaluations(
            run,
            config,
            create_small_table(spark, entries, _FITS_SCHEMA),
            scores_df,
            sets.keys,
        )
    _update_latest_pointer(f"{path_prefix}-LATEST", run)
    log.info("published %s", run.folder)
    return run


def _start(
    spark: SparkSession, named: str, settings: Mapping[str, Any], plugins: Plugins
) -> tuple[Run, int]:
    """Resume an interrupted run with matching settings or create a new one. Return the run and its attempt count."""
    run = resolve_run_pointer(spark, f"{named}-STARTED")
    now = datetime.now(timezone.utc)
    if (
        not run
        or run == resolve_run_pointer(spark, f"{named}-LATEST")
        or not _settings_match(run.settings(), settings)
    ):
        run = Run(spark, f"{named}-{now:%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}")
        filesystem.write_json(
            spark, f"{run.folder}/settings.json", {**settings, "started_at": now}
        )
        _update_latest_pointer(f"{named}-STARTED", run)
    with new_version(spark, f"{run.folder}/starts") as version_dir:
        attempt_metadata = {
            "started_at": now,
            "plugins": repr(plugins),
            "spark_version": spark.version,
        }
        filesystem.write_json(spark, f"{version_dir}/start.json", attempt_metadata)
    attempt_count = len(list(iter_complete_versions(spark, f"{run.folder}/starts")))
    log.info("start %d of %s", attempt_count, run.folder)
    return run, attempt_count


def _update_latest_pointer(pointer_path: str, run: Run) -> None:
    with new_version(run.spark, pointer_path) as version_dir:
        filesystem.write_json(
            run.spark,
            f"{version_dir}/run.json",
            {"run": posixpath.basename(run.folder)},
        )


def find_latest_run(spark: SparkSession, output_dir: str, name: str) -> Run | None:
    """Return the latest run published under ``name``, or None if there is none."""
    return resolve_run_pointer(spark, f"{output_dir}/{name}-LATEST")


def resolve_run_pointer(spark: SparkSession, latest_path: str) -> Run | None:
    """Resolve a pointer directory such as ``<name>-LATEST`` to its run. Return None if the path is not a pointer."""
    version_dir = find_current_version(spark, latest_path)
    if not version_dir or not filesystem.exists(spark, f"{version_dir}/run.json"):
        return None
    run_name = filesystem.read_json(spark, f"{version_dir}/run.json")["run"]
    return Run(
        spark, posixpath.join(posixpath.dirname(latest_path.rstrip("/")), run_name)
    )


def run_batch(spark: SparkSession, configs: Iterable[RunConfig | str]) -> Iterator[Run]:
    """Run configurations sequentially, yielding each run once it is published.

    Published runs that are up to date are reused, so an interrupted batch resumes where it
    left off. All configurations are validated before the first run starts.
    """
    for config in [load_config(config) for config in configs]:
        yield refresh_run(spark, config)


def batch_evaluations(
    spark: SparkSession, configs: Iterable[RunConfig | str]
) -> DataFrame:
    """Execute any unpublished or stale runs in a batch and return the ROC-AUC of every model in the batch."""
    configs = [load_config(config) for config in configs]
    columns = ["model_name", "train_rows", "test_rows", "test_positives", "roc_auc"]
    return union_by_name(
        run.table("evaluations").select(lit(config.name).alias("run_name"), *columns)
        for config, run in zip(configs, run_batch(spark, configs))
    )


def load_cleaned_input(
    spark: SparkSession,
    config: RunConfig,
    source: DataFrame | str | None = None,
    plugins: Plugins = Plugins(),
) -> DataFrame:
    """Load a run's input, applying the standard cleaning for license records and then any plugin cleaning steps."""
    if source is None and not config.input_path:
        raise ValueError(f"configuration {config.name!r} has no input_path")
    input_df = open_table(spark, config.input_path if source is None else source)
    return apply_steps(
        (
            clean_joined_records(input_df)
            if config.input_kind == LICENSE_RECORDS
            else input_df
        ),
        plugins.cleaning,
    )


def build_feature_sets(
    input_df: DataFrame, config: RunConfig, plugins: Plugins = Plugins()
) -> FeatureSets:
    """Split the cleaned input, build each set's features, and materialize the result partitioned by set."""
    required_cols = [
        *config.features,
        *config.keys,
        *filter(None, [config.split_column]),
    ]
    is_license_input = config.input_kind == LICENSE_RECORDS
    if missing_cols := [
        name
        for name in (
            required_cols if is_license_input else [*required_cols, config.target]
        )
        if name not in input_df.columns
    ]:
        raise ValueError(
            f"the input of {config.name!r} lacks the columns {', '.join(missing_cols)}"
        )
    if is_license_input:
        sets_df, keys = (
            config.feature_builder(plugins.generators).split_sets(
                input_df, config.splits
            ),
            PANEL_KEY,
        )
        non_feature_cols = {*SET_KEY, *keys, config.target}
    else:
        sets_df, keys = _split_feature_table(input_df, config), config.keys or [
            "row_number"
        ]
        non_feature_cols = {*SET_KEY, *keys, config.target, config.split_column}
        if config.features:
            non_feature_cols = set(sets_df.columns) - set(config.features)
    for transform in plugins.transformations:
        # Materialize first: a transform usually reads its input twice, to compute statistics and to apply them.
        sets_df = transform(materialize(sets_df), by=SET_KEY)
    feature_cols = [name for name in sets_df.columns if name not in non_feature_cols]
    complete_df = drop_incomplete_rows(sets_df, feature_cols, config.target).select(
        *SET_KEY, *keys, config.target, *feature_cols
    )
    return FeatureSets(
        materialize(complete_df, partition_by=SET_KEY),
        keys,
        feature_cols,
        config.target,
    )


def _split_feature_table(df: DataFrame, config: RunConfig) -> DataFrame:
    if config.positive_label is None:
        numeric_target = col(config.target).try_cast("double")
        label = when(numeric_target.isin(0, 1), numeric_target)
    else:
        label = col(config.target) == config.positive_label
    df = df.withColumn(config.target, label.cast("int"))
    if not config.keys:
        df = materialize(df.withColumn("row_number", monotonically_increasing_id()))
    return assign_splits(df, config.split_column, config.splits)


def _fit_pending_models(
    run: Run,
    start: int,
    config: RunConfig,
    sets: FeatureSets,
    set_stats: Mapping[tuple, Row],
    max_fits: int | None,
) -> list[dict]:
    """Fit models missing from the ledger, using one job pool for all splits, and return the grid's ledger entries."""
    ledger = run.ledger
    split_indices = range(1, len(config.splits) + 1)
    entries = {
        (index, spec.name): ledger.entry(spec.name, index)
        for index in split_indices
        for spec in config.models
    }
    pending = [fit_key for fit_key, entry in entries.items() if not entry]
    train_stats = {
        index: set_stats.get((index, TRAIN), _EMPTY_SET_COUNTS)
        for index in split_indices
    }
    # A training set without both classes cannot be fitted, so it does not count towards max_fits.
    trainable = [
        (index, name)
        for index, name in pending
        if 0 < train_stats[index].positives < train_stats[index].rows
    ]
    deferred = set(trainable[max_fits:] if max_fits is not None else [])
    scheduled = [fit_key for fit_key in pending if fit_key not in deferred]

    def encode_training_set(index: int) -> TrainingSet:
        store_vectors = requires_feature_vectors(
            config.model(name) for split, name in scheduled if split == index
        )
        training_set = build_training_set(
            filter_split_set(sets.rows, index, TRAIN),
            sets.features,
            sets.target,
            sets.keys,
            store_vectors,
        )
        return replace(training_set, home=ledger.folder, name=f"split-{index}")

    jobs, scheduled_splits = {}, sorted({index for index, _ in scheduled})
    for index, training_set in zip(
        scheduled_splits,
        run_in_parallel(
            run.spark,
            [partial(encode_training_set, index) for index in scheduled_splits],
        ),
    ):
        specs = [config.model(name) for split, name in scheduled if split == index]
        split_jobs = build_fit_jobs(
            training_set, specs, partial(ledger.record, index, start), config.models
        )
        jobs |= {(index, spec.name): job for spec, job in zip(specs, split_jobs)}
    entries.update(
        zip(scheduled, run_jobs(run.spark, [jobs[fit_key] for fit_key in scheduled]))
    )
    if deferred:
        raise FitLimitReached(
            f"{run.folder} lacks {len(deferred)} of {len(entries)} fits; start it again to carry on"
        )
    return list(entries.values())


def _write_scores(
    run: Run,
    config: RunConfig,
    plugins: Plugins,
    sets: FeatureSets,
    entries: list[dict],
) -> DataFrame:
    """Score the test sets with the saved models and write the results. Each job loads one family for one split."""
    passthrough_cols = [*sets.keys, config.target]
    model_names = defaultdict(list)
    for entry in entries:
        if entry["status"] == "fitted":
            model_names[
                entry["split_index"], config.model(entry["model_name"]).family
            ].append(entry["model_name"])

    def encode_test_set(index: int, name: str) -> DataFrame:
        return Classifier.load_encoder(run.spark, run.model_path(name, index)).encode(
            sets.test_rows(index)
        )

    model_name_by_split = {index: names[0] for (index, _), names in model_names.items()}
    encoded_test_sets = {
        index: encode_test_set(index, name)
        for index, name in model_name_by_split.items()
    }

    def write_family_scores(version_dir: str, index: int, family: str) -> None:
        classifiers = [
            run.ledger.classifier(name, index) for name in model_names[index, family]
        ]
        test_df = sets.test_rows(index)
        if scoring_rule := plugins.scoring.get(family):
            scores_df = union_by_name(
                scoring_rule(clf, test_df).withColumn("model_name", lit(clf.spec.name))
                for clf in classifiers
            )
        else:
            scores_df = score_encoded(
                classifiers, encoded_test_sets[index], passthrough_cols
            )
        scores_df = scores_df.select(
            "model_name", *passthrough_cols, col("score").cast("double")
        )
        scores_df.write.parquet(
            f"{version_dir}/split_index={index}/model_family={family}"
        )

    empty_scores_df = score_classifiers(
        [], sets.rows, ["split_index", *passthrough_cols]
    ).select(*MODEL_AND_SPLIT, *passthrough_cols, "score")
    if not model_names:
        return write_output(empty_scores_df, f"{run.folder}/scores")
    with new_version(run.spark, f"{run.folder}/scores") as version_dir:
        run_in_parallel(
            run.spark,
            [
                partial(write_family_scores, version_dir, *group_key)
                for group_key in model_names
            ],
        )
        return finalize_files(run.spark, version_dir, empty_scores_df.schema)


def _write_evaluations(
    run: Run, config: RunConfig, fits: DataFrame, scores: DataFrame, keys: Sequence[str]
) -> None:
    score_steps_df, metrics_at_k_df = run_in_parallel(
        run.spark,
        [
            lambda: materialize(score_steps(scores, MODEL_AND_SPLIT)),
            lambda: materialize(
                metrics_in_top(scores, MODEL_AND_SPLIT, keys, config.k_bp)
            ),
        ],
    )
    roc_auc_df = area_under_roc(score_steps_df, MODEL_AND_SPLIT).select(
        *MODEL_AND_SPLIT, "roc_auc"
    )
    metrics_df = roc_auc_df.join(
        pivot_metrics(metrics_at_k_df, MODEL_AND_SPLIT, config.k_bp), MODEL_AND_SPLIT
    )
    best_models_df = rank_models(
        metrics_at_k_df.where(col("k_bp") == config.rank_at_bp),
        ["k_bp"],
        config.rank_by,
        also=["base_rate"],
    )
    pr_curves_df = precision_recall_curve(score_steps_df, MODEL_AND_SPLIT)
    run_in_parallel(
        run.spark,
        [
            partial(
                write_output,
                fits.join(metrics_df, MODEL_AND_SPLIT, "left"),
                f"{run.folder}/evaluations",
                csv=True,
            ),
            partial(
                write_output,
                pr_curves_df,
                f"{run.folder}/precision_recall",
                partition_by=MODEL_AND_SPLIT,
            ),
            partial(
                write_output, best_models_df, f"{run.folder}/best_models", csv=True
            ),
        ],
    )
