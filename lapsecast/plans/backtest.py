"""Backtest a renewal model against baseline models at each cutoff year."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, create_map, datediff, explode, lit, make_date

from lapsecast.functions.numbers import ratio_or_zero
from lapsecast.models.grid import model
from lapsecast.models.training import fit_grid, score_grid
from lapsecast.operators.dummies import dummy_names
from lapsecast.operators.joins import union_by_name
from lapsecast.operators.metrics import area_under_roc, confusion_counts, score_steps
from lapsecast.operators.panel import (
    HORIZON_YEARS,
    WINDOW_KINDS,
    build_backtest_cohorts,
)
from lapsecast.operators.records import SITE, load_records
from lapsecast.plans.panel import CUTOFF_YEARS
from lapsecast.session import run_in_parallel
from lapsecast.sources.outputs import resolve_output_dir, write_output
from lapsecast.sources.workspace import leaves_no_tables, materialize

MODELS = (model("logistic", "logistic"), model("stump", "tree", max_depth=1))
THRESHOLDS = [step / 20 for step in range(21)]

_COHORT_KEY = ["cutoff_year", "window_kind"]
_FEATURES = ("history_records", "granted_renewals", "days_to_expiry", "license_kind")


@leaves_no_tables
def renewal_backtest_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff_years: Sequence[int] = CUTOFF_YEARS,
    window_kinds: Sequence[str] = WINDOW_KINDS,
) -> DataFrame:
    """Predict renewal probabilities for each cohort's sites, training only on outcomes known by its cutoff.

    A sliding window trains on the latest cohort with known outcomes, an expanding window on all of them.
    The logistic regression is compared with a ``stump``, the training renewal rate (``chance``) and the
    ``majority`` class. Also writes precision and recall by threshold, and the improvement over each baseline.
    """
    eligible_years = {
        year: sorted(
            train_year
            for train_year in cutoff_years
            if train_year + HORIZON_YEARS <= year
        )
        for year in cutoff_years
    }
    if (
        not any(eligible_years.values())
        or not window_kinds
        or not set(window_kinds) <= set(WINDOW_KINDS)
    ):
        raise ValueError(
            f"a backtest needs cut-offs {HORIZON_YEARS} years apart, and windows among {WINDOW_KINDS}"
        )
    derived_columns = {
        "days_to_expiry": datediff(
            "last_expiry", make_date("cutoff_year", lit(1), lit(1))
        ),
        "license_kind": dummy_names(["license_code"]),
        "outcome": col("renewed").cast("int"),
    }
    cohorts = build_backtest_cohorts(
        load_records(spark, data_dir), eligible_years, window_kinds, with_history=True
    )
    cohorts, output_root = materialize(
        cohorts.withColumns(derived_columns), _COHORT_KEY
    ), resolve_output_dir(spark, output_dir)
    jobs = [
        partial(
            _score_cohort,
            cohorts,
            kind,
            year,
            train_years[-1:] if kind == "sliding" else train_years,
        )
        for kind in window_kinds
        for year, train_years in eligible_years.items()
        if train_years
    ]
    scores = union_by_name(run_in_parallel(spark, jobs)).select(
        *_COHORT_KEY, "model_name", *SITE, "renewed", "score"
    )
    scores = write_output(scores, f"{output_root}/backtest_scores")
    _write_comparison(
        scores.withColumn("outcome", col("renewed").cast("int")), output_root
    )
    return scores


def _score_cohort(
    cohorts: DataFrame, kind: str, cutoff_year: int, train_years: Sequence[int]
) -> DataFrame:
    cohorts = cohorts.where(col("window_kind") == kind)
    year = col("cutoff_year")
    train = cohorts.where(year.isin(train_years))
    test = cohorts.where(year == cutoff_year)
    fits = fit_grid(train, MODELS, _FEATURES, "outcome", ["cutoff_year", *SITE])
    passthrough_columns = [*_COHORT_KEY, *SITE, "renewed"]
    if not fits[0].saw_both_classes:
        return score_grid([], test, passthrough_columns)
    base_rate = fits[0].train_positives / fits[0].train_rows
    baselines = create_map(
        *map(lit, ("chance", base_rate, "majority", float(base_rate > 0.5)))
    )
    return union_by_name(
        [
            score_grid(fits, test, passthrough_columns),
            test.select(
                *passthrough_columns, explode(baselines).alias("model_name", "score")
            ),
        ]
    )


def _write_comparison(scores: DataFrame, output_root: str) -> None:
    group_keys, (tp, fp, tn, fn) = [*_COHORT_KEY, "model_name"], map(
        col, ("tp", "fp", "tn", "fn")
    )
    per_threshold = scores.withColumn("threshold", explode(lit(THRESHOLDS))).groupBy(
        *group_keys, "threshold"
    )
    metric_columns = {
        "precision": ratio_or_zero(tp, tp + fp),
        "recall": ratio_or_zero(tp, tp + fn),
        "accuracy": (tp + tn) / (tp + fp + tn + fn),
    }
    curves = per_threshold.agg(
        *confusion_counts(col("score") >= col("threshold"))
    ).withColumns(metric_columns)
    curves = write_output(curves, f"{output_root}/survivor_precision_recall", csv=True)

    roc_auc = area_under_roc(score_steps(scores, group_keys), group_keys)
    metrics = (
        curves.where(col("threshold") == 0.5)
        .join(roc_auc, group_keys)
        .select(*group_keys, "roc_auc", "accuracy")
    )
    is_primary_model = col("model_name") == MODELS[0].name
    baselines = metrics.where(~is_primary_model).toDF(
        *_COHORT_KEY, "baseline", "baseline_roc_auc", "baseline_accuracy"
    )
    delta_columns = {
        f"{name}_lead": col(name) - col(f"baseline_{name}")
        for name in ("roc_auc", "accuracy")
    }
    comparison = (
        metrics.where(is_primary_model)
        .join(baselines, _COHORT_KEY)
        .withColumns(delta_columns)
    )
    write_output(comparison, f"{output_root}/against_baselines", csv=True)
