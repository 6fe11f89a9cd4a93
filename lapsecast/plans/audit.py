"""Bias audits: check whether model errors disproportionately affect new businesses or those in low-income tracts."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit

from lapsecast.config import RunConfig, load_config
from lapsecast.functions.numbers import to_basis_points, finite
from lapsecast.models.classifier import Classifier
from lapsecast.models.grid import expand_grid
from lapsecast.models.training import fit_grid
from lapsecast.operators.audit import (
    count_by_band,
    crosstab,
    with_disparities,
    with_quartile_band,
)
from lapsecast.operators.demographics import get_tract_incomes
from lapsecast.operators.joins import salted_lookup_join
from lapsecast.operators.metrics import SCORING_SET_KEY, flag_top_k, filter_valid_scores
from lapsecast.operators.quantiles import exact_quantiles
from lapsecast.operators.records import SITE
from lapsecast.plans.assembly import assemble_for_modelling
from lapsecast.plans.neighborhood import load_sites_with_tracts
from lapsecast.plans.runs import execute_run
from lapsecast.session import run_in_parallel
from lapsecast.sources.outputs import (
    find_current_version,
    resolve_output_dir,
    write_output,
)
from lapsecast.sources.schemas import LABEL, SAVED_FEATURE_COLUMNS
from lapsecast.sources.tables import load_table, open_table, create_small_table
from lapsecast.sources.workspace import with_size_stats

HIGHEST_INCOME_BAND = 4
UNKNOWN_BAND = 0

_AUDIT_SCHEMA = "band int, group_size bigint, positives bigint, tp bigint, fp bigint, tn bigint, fn bigint, mean_score double"


def subgroup_crosstab(
    spark: SparkSession, data_dir: str, percent: float = 2
) -> DataFrame:
    """Compute confusion counts and error rates for every stored scoring set, by renewal count quartile."""
    scores = filter_valid_scores(load_table(spark, data_dir, "run_scores")).fillna(
        {"renewals_seen": 0}
    )
    flagged, quartiles = run_in_parallel(
        spark,
        [
            lambda: flag_top_k(
                scores,
                SCORING_SET_KEY,
                [*SITE, "outcome", "renewals_seen"],
                to_basis_points(percent),
            ),
            lambda: exact_quantiles(scores, "renewals_seen", SCORING_SET_KEY),
        ],
    )
    return crosstab(
        with_quartile_band(
            flagged, "renewals_seen", SCORING_SET_KEY, quartiles=quartiles
        ),
        SCORING_SET_KEY,
    )


def income_group_disparities(
    spark: SparkSession, data_dir: str, percent: float = 2, period: str = "2013-17"
) -> DataFrame:
    """Compute flag and error rates by tract income quartile, relative to the highest-income quartile.

    Band 0 holds the businesses whose location, tract or income is unknown.
    """
    scores = filter_valid_scores(load_table(spark, data_dir, "run_scores"))
    incomes = get_tract_incomes(load_table(spark, data_dir, "survey_detail"), period)
    flagged, sites, tract_bands = run_in_parallel(
        spark,
        [
            lambda: flag_top_k(
                scores, SCORING_SET_KEY, [*SITE, "outcome"], to_basis_points(percent)
            ),
            lambda: load_sites_with_tracts(spark, data_dir),
            lambda: with_quartile_band(incomes, "medhhinc", band="income_band"),
        ],
    )
    site_bands = salted_lookup_join(
        sites, tract_bands, ["geoid"], SITE, "inner"
    ).select(*SITE, "income_band")
    banded = salted_lookup_join(
        flagged, with_size_stats(site_bands), SITE, ["rank"], like=scores
    )
    metrics = crosstab(
        banded.fillna({"income_band": UNKNOWN_BAND}), SCORING_SET_KEY, "income_band"
    )
    metrics = metrics.withColumns(
        {"flagged": col("tp") + col("fp"), "flag_rate": col("pprev")}
    )
    rate_columns = ["flag_rate", "fpr", "fnr"]
    metrics = metrics.select(
        *SCORING_SET_KEY, "income_band", "group_size", "flagged", *rate_columns
    )
    return with_disparities(
        metrics, SCORING_SET_KEY, "income_band", HIGHEST_INCOME_BAND, rate_columns
    )


def train_and_save_tree(
    features: DataFrame, last_year: int, max_depth: int, model_path: str
) -> bool:
    """Fit a decision tree on the saved features through ``last_year`` and save it. Return whether a model was fitted."""
    train = features.where(col("panel_year") <= last_year)
    grid = expand_grid({"tree": {"max_depth": [max_depth]}})
    (fit,) = fit_grid(train, grid, SAVED_FEATURE_COLUMNS, LABEL, ["row_id"])
    if fit.classifier:
        fit.classifier.save(features.sparkSession, model_path)
    return fit.classifier is not None


def audit_saved_model(
    spark: SparkSession,
    model_path: str,
    features_path: str,
    output_dir: str | None = None,
    attribute: str = "num_renewals",
    percent: float = 2,
) -> DataFrame:
    """Score a saved feature set with a saved model, and count its errors by quartile of ``attribute``.

    The model is not refitted. Missing features and any label other than 1 are treated as 0. Columns
    that are neither features nor the label break ties between equal scores, in schema order.
    """
    classifier = Classifier.load(spark, model_path)
    features = open_table(spark, features_path)
    non_key_columns = {
        *classifier.encoder.numbers,
        *classifier.encoder.name_lists,
        attribute,
        LABEL,
    }
    key_columns = [
        column for column in features.columns if column not in non_key_columns
    ]
    scored = write_output(
        classifier.score(features),
        f"{resolve_output_dir(spark, output_dir)}/scored_set",
    ).withColumns(
        {
            "outcome": col(LABEL).eqNullSafe(1).cast("int"),
            attribute: coalesce(finite(attribute), lit(0.0)),
        }
    )
    flagged, quartiles = run_in_parallel(
        spark,
        [
            lambda: flag_top_k(
                scored,
                [],
                [*key_columns, "outcome", attribute],
                to_basis_points(percent),
            ),
            lambda: exact_quantiles(scored, attribute),
        ],
    )
    banded = with_quartile_band(flagged, attribute, quartiles=quartiles)
    metrics = count_by_band(
        banded,
        [],
        "band",
        F.sum("outcome").alias("positives"),
        avg("score").alias("mean_score"),
    )
    return metrics.select(
        "band", "group_size", "positives", "tp", "fp", "tn", "fn", "mean_score"
    )


def saved_model_audit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    train_until: int = 2008,
    test_year: int = 2010,
) -> DataFrame:
    """Save a decision stump and its test set, then run :func:`audit_saved_model` using only their paths."""
    output_root = resolve_output_dir(spark, output_dir)
    features = load_table(spark, data_dir, "saved_features")
    if not train_and_save_tree(features, train_until, 1, f"{output_root}/model"):
        return create_small_table(spark, [], _AUDIT_SCHEMA)
    write_output(
        features.where(col("panel_year") == test_year), f"{output_root}/test_set"
    )
    return audit_saved_model(
        spark, f"{output_root}/model", f"{output_root}/test_set", output_root
    )


def production_model_audit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: RunConfig | str = "stump",
) -> DataFrame:
    """Run a configuration's first model on its first split of the assembled data, and audit the saved model."""
    output_root = resolve_output_dir(spark, output_dir)
    config = load_config(config)
    overrides = {"splits": config.splits[:1], "models": config.models[:1]}
    config = replace(
        config,
        name="audit",
        input_path=None,
        output_dir=output_root,
        keep_test_sets=True,
        **overrides,
    )
    run = execute_run(spark, config, assemble_for_modelling(spark, data_dir, config))
    model_path = run.model_path(config.models[0].name, 1)
    if not find_current_version(spark, model_path):
        return create_small_table(spark, [], _AUDIT_SCHEMA)
    return audit_saved_model(spark, model_path, run.test_set_path(1), output_root)
