"""Score businesses with the final model to prioritize businesses and tracts for outreach.

If a model path is given, the saved model is loaded. Otherwise the named model (or the only one in the
configuration) is fitted on the training set of the requested split.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, avg, coalesce, col, count_if, lit, log1p, when

from lapsecast.config import RunConfig, load_config
from lapsecast.functions.numbers import to_basis_points
from lapsecast.models.classifier import Classifier
from lapsecast.models.grid import expand_grid
from lapsecast.operators.joins import salted_lookup_join
from lapsecast.operators.metrics import (
    flag_top_k,
    is_in_top_k,
    metric_column_name,
    rank_by_score,
)
from lapsecast.operators.records import SITE, filter_dated
from lapsecast.operators.risk import (
    fill_missing_tracts,
    rank_tracts,
    aggregate_by_tract,
)
from lapsecast.operators.sites import summarize_sites, with_latest_names
from lapsecast.operators.tracts import POINT_TRACT, get_land_tracts
from lapsecast.plans.assembly import assemble_for_modelling
from lapsecast.plans.runs import (
    FeatureSets,
    Run,
    build_feature_sets,
    load_cleaned_input,
    execute_run,
    resolve_run_pointer,
)
from lapsecast.session import run_in_parallel
from lapsecast.sources.outputs import resolve_output_dir, write_output
from lapsecast.sources.tables import load_table
from lapsecast.sources.workspace import leaves_no_tables, materialize, temporary_tables

_NAME_COLUMNS = ("legal_name", "dba_name")


def _load_cleaned_records(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig,
    joined_path: str | None,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    return load_cleaned_input(
        spark,
        config,
        joined_path or assemble_for_modelling(spark, data_dir, config, extra_columns),
    )


def _build_split_feature_sets(
    records: DataFrame, config: RunConfig, split_index: int
) -> FeatureSets:
    if not 1 <= split_index <= len(config.splits):
        raise ValueError(f"configuration {config.name!r} has no split {split_index}")
    return build_feature_sets(
        records, replace(config, splits=[config.splits[split_index - 1]])
    )


def _load_classifier(
    spark: SparkSession, model: Run | str, model_name: str | None, split_index: int
) -> Classifier | None:
    run = model if isinstance(model, Run) else resolve_run_pointer(spark, model)
    return (
        run.classifier(model_name, split_index)
        if run
        else Classifier.load(spark, model)
    )


def _score_sites(classifier: Classifier | None, features: DataFrame) -> DataFrame:
    """Score each site, or return an empty DataFrame if there is no classifier because the training set was empty."""
    scored = (
        classifier.score(features)
        if classifier
        else features.withColumn("score", lit(0.0)).where(lit(False))
    )
    return materialize(scored.select(*SITE, "score"))


def _get_site_tracts(
    records: DataFrame, config: RunConfig, output_column: str
) -> DataFrame:
    sites = summarize_sites(filter_dated(records, config.observed_until), [POINT_TRACT])
    return sites.select(*SITE, col(POINT_TRACT).alias(output_column))


def _write_target_list(
    scores: DataFrame, records: DataFrame, percent: float, output_root: str
) -> DataFrame:
    ranked = rank_by_score(scores, [], SITE, "risk_rank")
    is_at_risk = is_in_top_k(to_basis_points(percent), "risk_rank")
    ranked_with_names = with_latest_names(ranked, records).select(
        *SITE,
        "legal_name",
        "dba_name",
        "score",
        "risk_rank",
        is_at_risk.alias("at_risk"),
    )
    predictions = write_output(ranked_with_names, f"{output_root}/predictions")
    write_output(
        predictions.where("at_risk").drop("at_risk").orderBy("risk_rank"),
        f"{output_root}/target_list",
        csv=True,
    )
    return predictions


@leaves_no_tables
def predict_at_risk_businesses(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: RunConfig | str = "stump",
    year: int = 2018,
    percent: float = 2,
    joined_path: str | None = None,
    model_path: str | None = None,
    model_name: str | None = None,
    split_index: int = 1,
) -> DataFrame:
    """Score and rank every business in ``year``, and write the top ``percent`` by risk with their names.

    ``joined_path`` points to a previously assembled joined table. ``model_path`` points to a saved model
    or a published run.
    """
    config, output_root = load_config(config), resolve_output_dir(spark, output_dir)
    spec = None if model_path else config.model(model_name)
    records = _load_cleaned_records(spark, data_dir, config, joined_path, _NAME_COLUMNS)

    def load_or_fit_classifier() -> Classifier | None:
        if model_path:
            return _load_classifier(spark, model_path, model_name, split_index)
        return (
            _build_split_feature_sets(records, config, split_index)
            .fit(1, [spec])[0]
            .classifier
        )

    build_scoring_table = config.feature_builder().scoring_table
    classifier, features = run_in_parallel(
        spark,
        [
            load_or_fit_classifier,
            lambda: materialize(build_scoring_table(records, year)),
        ],
    )
    return _write_target_list(
        _score_sites(classifier, features), records, percent, output_root
    )


@leaves_no_tables
def predicted_failure_clusters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: RunConfig | str = "stump",
    percent: float = 1,
    top_tracts: int = 10,
    joined_path: str | None = None,
    model_path: str | None = None,
    model_name: str | None = None,
    split_index: int = 1,
) -> DataFrame:
    """Flag the top ``percent`` of a split's test set by risk, and rank all land tracts by flagged business count."""
    config = load_config(config)
    output_root = resolve_output_dir(spark, output_dir)
    spec = None if model_path else config.model(model_name)
    records = _load_cleaned_records(spark, data_dir, config, joined_path)
    feature_sets = _build_split_feature_sets(records, config, split_index)
    if model_path:
        classifier = _load_classifier(spark, model_path, model_name, split_index)
    else:
        classifier = feature_sets.fit(1, [spec])[0].classifier
    scores = _score_sites(classifier, feature_sets.test_rows(1))
    sites = write_output(
        flag_top_k(scores, [], SITE, to_basis_points(percent)),
        f"{output_root}/site_results",
    )

    tract_totals = aggregate_by_tract(sites, _get_site_tracts(records, config, "geoid"))
    tracts = fill_missing_tracts(
        tract_totals, get_land_tracts(load_table(spark, data_dir, "tract_shapes"))
    )
    tracts = tracts.withColumn("log_failures", log1p("predicted_failures"))
    return write_output(
        rank_tracts(tracts, "predicted_failures", top=top_tracts),
        f"{output_root}/tract_results",
    )


@leaves_no_tables
def deliver(
    spark: SparkSession,
    joined: DataFrame | str,
    model: Run | str,
    output_dir: str | None = None,
    config: RunConfig | str = "stump",
    model_name: str | None = None,
    split_index: int = 1,
    year: int = 2018,
    percent: float = 2,
) -> DataFrame:
    """Write the target list and its per-tract counts using a saved model or a published run, without training.

    For a run, ``model_name`` selects the model and defaults to the best one. ``config`` defines how the
    features the model was trained on are built from the ``joined`` table.
    """
    config = load_config(config)
    output_root = resolve_output_dir(spark, output_dir)
    classifier = _load_classifier(spark, model, model_name, split_index)
    records = load_cleaned_input(spark, config, joined)
    scores = _score_sites(
        classifier, config.feature_builder().scoring_table(records, year)
    )
    predictions = _write_target_list(scores, records, percent, output_root)
    predictions_with_tracts = materialize(
        predictions.join(
            _get_site_tracts(records, config, "geoid_2010"), list(SITE), "left"
        )
    )
    counts = (
        predictions_with_tracts.dropna(subset="geoid_2010")
        .groupBy("geoid_2010")
        .agg(count_if("at_risk").alias("tract_at_risk"))
    )
    counts = write_output(counts, f"{output_root}/at_risk_by_tract")
    sites = salted_lookup_join(
        predictions_with_tracts, counts, ["geoid_2010"], SITE
    ).fillna({"tract_at_risk": 0})
    model_name_column = lit(classifier and classifier.spec.name).cast("string")
    return write_output(
        sites.withColumn("model_name", model_name_column), f"{output_root}/outreach"
    )


def selected_model_outreach(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: RunConfig | str = "stump",
    depths: Sequence[int | None] = (None, 1, 5),
) -> DataFrame:
    """Backtest decision trees of several depths, then call :func:`deliver` with the best saved model.

    ``mean_precisions`` holds each depth's precision at the configured cutoff, averaged across splits.
    """
    output_root = resolve_output_dir(spark, output_dir)
    tree_specs = expand_grid({"tree": {"max_depth": list(depths)}})
    overrides = {
        "name": "depths",
        "models": tree_specs,
        "rank_by": "precision",
        "input_path": None,
        "output_dir": output_root,
    }
    config = replace(load_config(config), **overrides)
    with temporary_tables(spark):
        joined = assemble_for_modelling(spark, data_dir, config, _NAME_COLUMNS)
        run = execute_run(spark, config, joined)
        sites = deliver(spark, joined, run, output_root, config)
    precision = col(metric_column_name("precision", config.rank_at_bp))
    mean_exprs = (
        coalesce(avg(when(col("model_name") == spec.name, precision)), lit(0.0))
        for spec in tree_specs
    )
    mean_precisions = (
        run.table("evaluations")
        .agg(array(*mean_exprs))
        .scalar()
        .alias("mean_precisions")
    )
    id_columns = (*SITE, "legal_name", "dba_name", "geoid_2010", "model_name")
    return sites.select(
        *id_columns, mean_precisions, "score", "risk_rank", "at_risk", "tract_at_risk"
    )
