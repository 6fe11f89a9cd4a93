"""Every job that has a statement in a ``*_sql`` module returns what DuckDB returns for it."""

from concurrent.futures import ThreadPoolExecutor, wait

import pytest

from lapsecast.plans import (
    assembly,
    assembly_sql,
    audit,
    audit_sql,
    census,
    census_sql,
    chains,
    chains_sql,
    classifiers,
    classifiers_sql,
    exploration,
    exploration_sql,
    features,
    features_sql,
    history,
    history_sql,
    ingest,
    ingest_sql,
    lapses,
    lapses_sql,
    neighborhood,
    neighborhood_sql,
    panel,
    panel_sql,
    preparation,
    preparation_sql,
    profiling,
    profiling_sql,
    scores,
    scores_sql,
    splitting,
    splitting_sql,
    trends,
    trends_sql,
)
from lapsecast.sources.outputs import write_output
from tests.support import (
    find_cartesian_joins,
    assert_same_rows,
    described_as,
    run_duckdb_sql,
)

SQL_BY_JOB = {
    assembly.assemble_joined_table: assembly_sql.ASSEMBLE_JOINED_TABLE,
    assembly.assign_licenses_to_tracts: assembly_sql.ASSIGN_LICENSES_TO_TRACTS,
    assembly.clean_joined_table: assembly_sql.CLEAN_JOINED_TABLE,
    assembly.license_attributes: assembly_sql.LICENSE_ATTRIBUTES,
    assembly.license_government_data: assembly_sql.LICENSE_GOVERNMENT_DATA,
    assembly.owner_business_counts: assembly_sql.OWNER_BUSINESS_COUNTS,
    assembly.tract_join_coverage: assembly_sql.TRACT_JOIN_COVERAGE,
    audit.income_group_disparities: audit_sql.INCOME_GROUP_DISPARITIES,
    audit.subgroup_crosstab: audit_sql.SUBGROUP_CROSSTAB,
    census.annual_macro_series: census_sql.ANNUAL_MACRO_SERIES,
    census.extract_survey_sheets: census_sql.EXTRACT_SURVEY_SHEETS,
    census.load_demographics: census_sql.DEMOGRAPHICS,
    chains.chain_name_share: chains_sql.CHAIN_NAME_SHARE,
    chains.chain_site_status: chains_sql.CHAIN_SITE_STATUS,
    classifiers.best_stump_per_feature: classifiers_sql.BEST_STUMP_PER_FEATURE,
    classifiers.nearest_neighbor_scores: classifiers_sql.NEAREST_NEIGHBOR_SCORES,
    exploration.activity_mix_by_term: exploration_sql.ACTIVITY_MIX_BY_TERM,
    exploration.category_frequencies: exploration_sql.CATEGORY_FREQUENCIES,
    exploration.license_description_profile: exploration_sql.LICENSE_DESCRIPTION_PROFILE,
    exploration.license_duration_histogram: exploration_sql.LICENSE_DURATION_HISTOGRAM,
    exploration.license_null_profile: exploration_sql.LICENSE_NULL_PROFILE,
    exploration.licenses_by_type_and_year: exploration_sql.LICENSES_BY_TYPE_AND_YEAR,
    features.balanced_dummies: features_sql.BALANCED_DUMMIES,
    features.business_year_features: features_sql.BUSINESS_YEAR_FEATURES,
    features.scoring_features: features_sql.SCORING_FEATURES,
    features.split_feature_sets: features_sql.SPLIT_FEATURE_SETS,
    history.combine_run_evaluations: history_sql.COMBINE_RUN_EVALUATIONS,
    ingest.geocode_backlog: ingest_sql.GEOCODE_BACKLOG,
    ingest.geocode_from_known_addresses: ingest_sql.GEOCODE_FROM_KNOWN_ADDRESSES,
    lapses.lapse_year_histogram: lapses_sql.LAPSE_YEAR_HISTOGRAM,
    lapses.lapsed_license_records: lapses_sql.LAPSED_LICENSE_RECORDS,
    lapses.lapses_by_ward: lapses_sql.LAPSES_BY_WARD,
    lapses.nonrenewals_by_activity: lapses_sql.NONRENEWALS_BY_ACTIVITY,
    lapses.renewal_histories: lapses_sql.RENEWAL_HISTORIES,
    neighborhood.nonrenewal_hotspots: neighborhood_sql.NONRENEWAL_HOTSPOTS,
    neighborhood.nonrenewals_in_tract: neighborhood_sql.NONRENEWALS_IN_TRACT,
    neighborhood.nonrenewals_in_zip: neighborhood_sql.NONRENEWALS_IN_ZIP,
    neighborhood.nonrenewals_within_radius: neighborhood_sql.NONRENEWALS_WITHIN_RADIUS,
    neighborhood.prior_nonrenewals_nearby: neighborhood_sql.PRIOR_NONRENEWALS_NEARBY,
    neighborhood.tract_nonrenewal_map: neighborhood_sql.TRACT_NONRENEWAL_MAP,
    neighborhood.ward_year_nonrenewals: neighborhood_sql.WARD_YEAR_NONRENEWALS,
    panel.activity_flags: panel_sql.ACTIVITY_FLAGS,
    panel.baseline_failure_rates: panel_sql.BASELINE_FAILURE_RATES,
    panel.business_year_labels: panel_sql.BUSINESS_YEAR_LABELS,
    panel.censored_labels: panel_sql.CENSORED_LABELS,
    panel.nonrenewals_over_time: panel_sql.NONRENEWALS_OVER_TIME,
    panel.renewal_backtest_cohorts: panel_sql.RENEWAL_BACKTEST_COHORTS,
    panel.site_history_features: panel_sql.SITE_HISTORY_FEATURES,
    panel.site_lifespans: panel_sql.SITE_LIFESPANS,
    panel.site_locations: panel_sql.SITE_LOCATIONS,
    preparation.category_encoding: preparation_sql.CATEGORY_ENCODING,
    preparation.feature_bins: preparation_sql.FEATURE_BINS,
    preparation.median_imputation: preparation_sql.MEDIAN_IMPUTATION,
    preparation.split_mean_imputation: preparation_sql.SPLIT_MEAN_IMPUTATION,
    preparation.split_scaling: preparation_sql.SPLIT_SCALING,
    profiling.feature_correlations: profiling_sql.FEATURE_CORRELATIONS,
    profiling.feature_histograms: profiling_sql.FEATURE_HISTOGRAMS,
    profiling.feature_outliers: profiling_sql.FEATURE_OUTLIERS,
    profiling.feature_summary: profiling_sql.FEATURE_SUMMARY,
    scores.at_risk_lists: scores_sql.AT_RISK_LISTS,
    scores.best_models: scores_sql.BEST_MODELS,
    scores.metrics_at_k: scores_sql.METRICS_AT_K,
    scores.precision_recall_curves: scores_sql.PRECISION_RECALL_CURVES,
    scores.risk_by_tract: scores_sql.RISK_BY_TRACT,
    scores.roc_auc: scores_sql.ROC_AUC,
    scores.threshold_metrics: scores_sql.THRESHOLD_METRICS,
    splitting.date_holdouts: splitting_sql.DATE_HOLDOUTS,
    splitting.temporal_splits: splitting_sql.TEMPORAL_SPLITS,
    trends.risk_change_by_service_area: trends_sql.RISK_CHANGE_BY_SERVICE_AREA,
    trends.site_survival_curves: trends_sql.SITE_SURVIVAL_CURVES,
}


@pytest.fixture(scope="module")
def results(request, spark, awkward_dir, empty_dir):
    """The selected jobs, started together because each alone would leave most cores idle."""
    folders = {"awkward": awkward_dir, "empty": empty_dir}

    def run(job, data):
        with described_as(spark, f"against SQL: {job.__name__}"):
            return job(spark, folders[data]).toArrow(), run_duckdb_sql(
                SQL_BY_JOB[job], folders[data]
            )

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.function is test_job_agrees_with_sql
    ]
    pool = ThreadPoolExecutor(6)
    yield {(case["job"], case["data"]): pool.submit(run, **case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["awkward", "empty"])
@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_agrees_with_sql(results, job, data):
    actual, expected = results[job, data].result()
    assert len(expected) or data == "empty"
    assert_same_rows(actual, expected)


def test_no_executed_plan_joins_all_pairs(spark, results, tmp_path):
    wait(results.values())
    with described_as(spark, "against SQL: a cross join hidden by a write"):
        write_output(
            spark.range(2).crossJoin(spark.range(2).toDF("other")), str(tmp_path)
        ).toArrow()
    assert find_cartesian_joins(spark, "against SQL") == {
        "against SQL: a cross join hidden by a write"
    }
