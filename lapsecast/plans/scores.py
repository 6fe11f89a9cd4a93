"""Evaluation of saved scores from earlier runs, and risk rankings of businesses and tracts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, try_divide

from lapsecast.functions.numbers import to_basis_points
from lapsecast.functions.text import folder_name
from lapsecast.operators.joins import salted_lookup_join
from lapsecast.operators.metrics import (
    K_BASIS_POINTS,
    SCORING_SET_KEY,
    approximate_pr_curve,
    area_under_roc,
    predict_failure,
    is_in_top_k,
    metrics_at_threshold,
    metrics_in_top,
    precision_recall_curve,
    rank_models,
    score_steps,
)
from lapsecast.operators.records import SITE, load_records
from lapsecast.operators.risk import rank_sites, rank_tracts, aggregate_by_tract
from lapsecast.operators.sites import with_latest_names
from lapsecast.operators.tracts import get_land_tracts
from lapsecast.plans.neighborhood import load_sites_with_tracts
from lapsecast.session import run_in_parallel
from lapsecast.sources.outputs import resolve_output_dir, read_output, write_output
from lapsecast.sources.tables import load_table
from lapsecast.sources.workspace import leaves_no_tables

# Models with this name prefix output signed margins; all others output probabilities.
MARGIN_MODEL_PREFIX = "svm"


def _load_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "run_scores")


def metrics_at_k(
    spark: SparkSession, data_dir: str, k_bp: Sequence[int] = K_BASIS_POINTS
) -> DataFrame:
    """Compute the threshold, accuracy, precision, recall and F1 per scoring set at each top-k cutoff (in basis points)."""
    return metrics_in_top(
        _load_scores(spark, data_dir), SCORING_SET_KEY, SITE, k_bp
    ).drop("base_rate")


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact area under the ROC curve for each scoring set."""
    return area_under_roc(
        score_steps(_load_scores(spark, data_dir), SCORING_SET_KEY), SCORING_SET_KEY
    )


@leaves_no_tables
def precision_recall_curves(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each scoring set's full precision-recall curve to its own partition, for use with :func:`read_curve`."""
    curves_df = precision_recall_curve(
        score_steps(_load_scores(spark, data_dir), SCORING_SET_KEY), SCORING_SET_KEY
    )
    path = f"{resolve_output_dir(spark, output_dir)}/precision_recall"
    return write_output(
        curves_df.withColumn("curve", folder_name(*SCORING_SET_KEY)), path, ["curve"]
    ).drop("curve")


def read_curve(
    spark: SparkSession, output_dir: str, run_id: str, model_name: str, split_index: int
) -> DataFrame:
    """Load one curve written by :func:`precision_recall_curves`, using partition pruning to skip the others."""
    key_values = [lit(value) for value in (run_id, model_name, split_index)]
    partition_df = read_output(spark, f"{output_dir}/precision_recall").where(
        col("curve") == folder_name(*key_values)
    )
    return partition_df.where(struct(*SCORING_SET_KEY) == struct(*key_values)).drop(
        "curve"
    )


def approx_precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each scoring set's precision-recall curve with 100 points, for sets too large to plot in full."""
    return approximate_pr_curve(_load_scores(spark, data_dir), SCORING_SET_KEY)


def threshold_metrics(
    spark: SparkSession,
    data_dir: str,
    threshold: float = 0.5,
    top_percents: Sequence[int] = (5, 10, 20, 50, 100),
) -> DataFrame:
    """Evaluate each scoring set with a fixed decision rule: probability >= ``threshold``, or a positive margin."""
    prediction = predict_failure(
        col("model_name").startswith(MARGIN_MODEL_PREFIX), threshold
    )
    return metrics_at_threshold(
        _load_scores(spark, data_dir), SCORING_SET_KEY, SITE, prediction, top_percents
    )


def best_models(
    spark: SparkSession, data_dir: str, k_bp: Sequence[int] = (10, 1000), limit: int = 5
) -> DataFrame:
    """Return each run's best models by mean precision across splits, with their lift over a random baseline."""
    metrics_df = metrics_in_top(
        _load_scores(spark, data_dir), SCORING_SET_KEY, SITE, k_bp
    )
    best_models_df = rank_models(
        metrics_df, ["run_id", "k_bp"], "precision", limit, also=["base_rate"]
    )
    lift = try_divide("mean_precision", "mean_base_rate").alias("lift")
    return best_models_df.select(
        "run_id",
        "k_bp",
        "model_name",
        "model_rank",
        "splits",
        "mean_precision",
        "mean_base_rate",
        lift,
    )


@leaves_no_tables
def at_risk_lists(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    percent: float = 2,
) -> DataFrame:
    """Write the highest-risk ``percent`` of sites in each scoring set, with their latest names."""
    at_risk_df = rank_sites(_load_scores(spark, data_dir), SCORING_SET_KEY).where(
        is_in_top_k(to_basis_points(percent), "risk_rank")
    )
    enriched_df = with_latest_names(
        at_risk_df.select(*SCORING_SET_KEY, *SITE, "risk_rank", "score"),
        load_records(spark, data_dir),
    )
    return write_output(
        enriched_df, f"{resolve_output_dir(spark, output_dir)}/at_risk_lists"
    )


def risk_by_tract(
    spark: SparkSession, data_dir: str, percent: float = 1, top_tracts: int = 10
) -> DataFrame:
    """Aggregate each scoring set's scores and flagged sites by tract, and mark the tracts with the most flagged sites."""
    ranked_df, sites_df = run_in_parallel(
        spark,
        [
            lambda: rank_sites(_load_scores(spark, data_dir), SCORING_SET_KEY),
            lambda: load_sites_with_tracts(spark, data_dir),
        ],
    )
    flagged_df = ranked_df.withColumn(
        "is_flagged", is_in_top_k(to_basis_points(percent), "risk_rank")
    )
    land_sites_df = salted_lookup_join(
        sites_df,
        get_land_tracts(load_table(spark, data_dir, "tract_shapes")),
        ["geoid"],
        SITE,
        "semi",
    )
    return rank_tracts(
        aggregate_by_tract(flagged_df, land_sites_df, SCORING_SET_KEY),
        "predicted_failures",
        SCORING_SET_KEY,
        top_tracts,
    )
