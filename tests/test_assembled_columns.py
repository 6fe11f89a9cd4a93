"""Tests that each job selects only the license columns it needs for assembly."""

from dataclasses import replace

import pytest

from lapsecast.config import load_config
from lapsecast.plans import assembly, audit, features, outreach
from lapsecast.sources.tables import load_table

KEY_AND_DATE_COLUMNS = {
    "license_id",
    "account_number",
    "site_number",
    "issued",
    "term_end",
}
FEATURE_INPUT_COLUMNS = KEY_AND_DATE_COLUMNS | {
    "city",
    "state_code",
    "zip_code",
    "ssa",
    "latitude",
    "longitude",
    "business_activity",
}


class AssemblyIntercepted(Exception):
    """Raised to abort a job as soon as it has selected its columns."""


@pytest.fixture
def columns_of(spark, empty_dir, monkeypatch):
    def fake_run_stages(spark, data_dir, columns, stage):
        raise AssemblyIntercepted(
            *load_table(spark, data_dir, "licenses").select(*columns).columns
        )

    def get_selected_columns(job, **overrides):
        with pytest.raises(AssemblyIntercepted) as exc_info:
            job(spark, empty_dir, config=replace(load_config("stump"), **overrides))
        return set(exc_info.value.args)

    monkeypatch.setattr(assembly, "_run_stages", fake_run_stages)
    return get_selected_columns


def test_at_risk_businesses_select_only_feature_inputs_and_names(columns_of):
    assert columns_of(outreach.predict_at_risk_businesses) == FEATURE_INPUT_COLUMNS | {
        "legal_name",
        "dba_name",
    }


def test_failure_clusters_exclude_name_columns(columns_of):
    assert columns_of(outreach.predicted_failure_clusters) == FEATURE_INPUT_COLUMNS


def test_audit_selects_only_feature_inputs(columns_of):
    assert columns_of(audit.production_model_audit) == FEATURE_INPUT_COLUMNS


@pytest.mark.parametrize(
    "job", ["scoring_features", "business_year_features", "split_feature_sets"]
)
def test_feature_tables_select_only_feature_inputs(columns_of, job):
    assert columns_of(getattr(features, job)) == FEATURE_INPUT_COLUMNS
