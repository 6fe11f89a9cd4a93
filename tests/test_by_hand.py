"""Edge-case tests with hand-computed results: ties, empty groups and range boundaries."""

import json
import math
from datetime import date, datetime

import pytest

from lapsecast.plans import (
    assembly,
    audit,
    census,
    chains,
    classifiers,
    exploration,
    lapses,
    neighborhood,
    panel,
    preparation,
    profiling,
    scores,
    splitting,
    trends,
)
from lapsecast.sources.schemas import SAVED_FEATURE_COLUMNS
from tests.support import make_license_row, to_sorted_tuples, write_tables

RENEWAL = {"application_type": "RENEW", "license_status": "AAI"}


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that writes the given tables to a temporary directory and runs a job on it."""
    return lambda job, **tables: job(spark, write_tables(tmp_path, **tables))


def term(license_id, account, issued, end, **columns):
    dates = {"term_start_date": issued, "term_expiration_date": end}
    return make_license_row(
        license_id, account, issued, **{"city": "VELMARRA", **dates, **columns}
    )


def make_feature_rows(**columns):
    defaults = {
        **dict.fromkeys(SAVED_FEATURE_COLUMNS, 1.0),
        "panel_year": 2010,
        "not_renewed_2yrs": 0,
    }
    return [
        {**defaults, "row_id": i, **dict(zip(columns, row))}
        for i, row in enumerate(zip(*columns.values()))
    ]


def make_score_rows(predictions, model_name="tree"):
    defaults = {
        "run_id": "r",
        "model_name": model_name,
        "split_index": 1,
        "site_number": 1,
    }
    return [
        {**defaults, "account_number": i, "score": score, "outcome": y}
        for i, (score, y) in enumerate(predictions)
    ]


def make_adjacent_tract_tables(tract_codes, tract_index_by_account):
    """Build unit-square tracts from west to east, and one license per account located in its assigned tract."""
    shapes = [
        {
            **{
                "feature_id": x,
                "vintage": 2010,
                "state_fips": "01",
                "county_fips": "001",
                "tract_code": code,
            },
            "geometry_json": json.dumps(
                {
                    "type": "Polygon",
                    "coordinates": [[[x, 0], [x + 1, 0], [x + 1, 1], [x, 1], [x, 0]]],
                }
            ),
        }
        for x, code in enumerate(tract_codes)
    ]
    licenses = [
        make_license_row(i, i, "1/1/10", latitude=0.5, longitude=x + 0.5)
        for i, x in tract_index_by_account.items()
    ]
    return {"tract_shapes": shapes, "licenses": licenses}


def test_censored_labels_depend_on_expiry_year(run):
    terms = [
        ("1/1/13", "12/31/14"),
        ("1/1/14", "1/1/15"),
        ("1/1/15", "12/31/16"),
        ("12/31/16", "1/1/17"),
    ]
    rows = [
        term(i, i, *dates)
        for i, dates in enumerate([*terms, ("1/1/17", "1/1/18"), ("1/1/14", "1/1/14")])
    ]
    assert to_sorted_tuples(
        run(panel.censored_labels, licenses=rows).drop("site_number")
    ) == [
        *((0, 2013, 0), (0, 2014, 1)),
        *((1, 2014, 1), (1, 2015, 1)),
        *((2, 2015, 0), (2, 2016, 0)),
        *((3, 2016, None), (3, 2017, None)),
    ]


def test_backtest_cohorts_at_history_and_horizon_boundaries(run):
    rows = [term(1, 1, "12/31/06", "12/31/10"), term(2, 1, "12/31/10", None, **RENEWAL)]
    rows += [
        term(3, 2, "1/1/07", "1/1/09"),
        term(4, 2, "1/1/11", None, **RENEWAL),
        term(5, 3, "1/1/08", "12/31/08"),
    ]
    cohorts_df = run(panel.renewal_backtest_cohorts, licenses=rows * 2).drop(
        "site_number", "last_expiry"
    )
    expected = [
        ("expanding", 1, 1, True),
        ("expanding", 2, 1, False),
        ("sliding", 2, 1, False),
    ]
    assert to_sorted_tuples(cohorts_df) == [(2009, *row) for row in expected]


def test_ward_nonrenewals_include_every_year(run):
    coordinates = {"latitude": 1.0, "longitude": 1.0}
    rows = [
        make_license_row(1, 1, "1/1/10", ward=7, **coordinates),
        make_license_row(2, 2, "1/1/11"),
        make_license_row(3, 2, "1/1/15"),
    ]
    assert to_sorted_tuples(run(neighborhood.ward_year_nonrenewals, licenses=rows)) == [
        (7, 2010, 1, 0, 0, 0, 0),
        (7, 2011, 1, 1, 1, 0, 0),
        (7, 2012, 0, 0, None, 1, 1),
        (7, 2013, 0, 0, None, 0, 1),
    ]


def test_threshold_is_inclusive_for_probabilities_and_exclusive_for_margins(run):
    predictions = [(0.5, 0), (0.5, 1), (0.0, 1), (0.0, 0), (-1.0, 0)]
    metrics_df = run(
        scores.threshold_metrics,
        run_scores=make_score_rows(predictions)
        + make_score_rows(predictions[1:], "svm"),
    )
    counts = {
        row[:2]: row[2:]
        for row in to_sorted_tuples(
            metrics_df.select("model_name", "top_percent", "tp", "fp", "tn", "fn")
        )
    }
    assert [counts["tree", percent] for percent in (10, 20, 50)] == [
        (0, 0, 0, 0),
        (0, 1, 0, 0),
        (1, 1, 0, 0),
    ]
    assert (counts["tree", 100], counts["svm", 100]) == ((1, 1, 2, 1), (1, 0, 2, 1))


def test_income_disparities_omit_empty_bands(run):
    codes = [f"00010{i}" for i in range(5)]
    survey = [
        {
            "geo_index": f"state:01> county:001> tract:{code}",
            "year_range": "2013-17",
            "b19013_001e": f"{i + 1}0",
        }
        for i, code in enumerate(codes)
    ]
    predictions = [(0.9, 0), (0.9, 0), (0.9, 0), (0.1, 1)] + [(0.0, 0)] * 96
    tables = make_adjacent_tract_tables(codes, {0: 1, 1: 4, 2: 4, 3: 0})
    disparities_df = run(
        audit.income_group_disparities,
        run_scores=make_score_rows(predictions),
        survey_detail=survey,
        **tables,
    )
    assert to_sorted_tuples(
        disparities_df.drop("run_id", "model_name", "split_index")
    ) == [
        (0, 96, 0, 0, 0, None, 0, 0, None),
        (1, 2, 1, 0.5, 1, 1, 1, 2, None),
        (4, 2, 1, 0.5, 0.5, None, 1, 1, None),
    ]


def test_water_tract_sites_count_toward_top_k_but_are_excluded_from_output(run):
    rows = make_score_rows([(1.0, 0), (0.5, 0), (0.5, 0), (0.25, 0)] + [(0.0, 0)] * 196)
    tables = make_adjacent_tract_tables(
        ["990000", "000200", "000100"], {0: 0, 1: 1, 2: 2, 3: 2}
    )
    risk_df = run(
        scores.risk_by_tract, run_scores=[*rows, {**rows[1], "score": 0.125}], **tables
    )
    assert to_sorted_tuples(risk_df.drop("run_id", "model_name", "split_index")) == [
        ("01001000100", 2, 0.75, 0, 2, True),
        ("01001000200", 1, 0.5, 1, 1, True),
    ]


def test_best_stump_breaks_ties_by_lowest_threshold(run):
    rows = make_feature_rows(
        num_sites=[1.0, 2.0, 3.0, 4.0, None], not_renewed_2yrs=[1, 0, 0, 1, 1]
    )
    (best_stump,) = to_sorted_tuples(
        run(classifiers.best_stump_per_feature, saved_features=rows)
    )
    assert best_stump == pytest.approx(("num_sites", 1, 1 / 3, 1, 3, 1, 1 / 3))


def test_correlations_use_pairwise_complete_rows(run):
    rows = make_feature_rows(
        num_sites=[1.0, 2.0, 3.0, 9.0], medhhinc=[1.0, 3.0, 2.0, float("inf")]
    )
    matrix = {
        row[:2]: row[2:]
        for row in to_sorted_tuples(
            run(profiling.feature_correlations, saved_features=rows)
        )
    }
    assert (
        matrix["num_sites", "medhhinc"]
        == matrix["medhhinc", "num_sites"]
        == pytest.approx((3, 0.5))
    )
    assert matrix["num_sites", "num_sites"] == pytest.approx((4, 1)) and matrix[
        "num_sites", "in_ssa"
    ] == (4, None)


def test_histogram_puts_maximum_in_last_bin_and_constants_in_middle_bin(run):
    bins_df = run(
        profiling.feature_histograms,
        saved_features=make_feature_rows(num_sites=[0.0, 1.0, 9.0, 10.0, None]),
    )
    non_empty_df = bins_df.where(
        "value_count > 0 AND column_name IN ('in_ssa', 'num_sites')"
    ).drop("bin_width")
    expected = [
        ("in_ssa", 5, 1, 5),
        ("num_sites", 0, 0, 1),
        ("num_sites", 1, 1, 1),
        ("num_sites", 9, 9, 2),
    ]
    assert to_sorted_tuples(non_empty_df) == expected and bins_df.count() == 90


def test_value_on_iqr_fence_is_not_an_outlier(run):
    rows = make_feature_rows(
        num_sites=[-1.0, 2.0, 3.0, 4.0, 7.5], in_ssa=[0.0, 0.0, 1.0, 0.0, 0.0]
    )
    outliers = to_sorted_tuples(run(profiling.feature_outliers, saved_features=rows))
    assert outliers == [(2, "in_ssa", 1, 0, 0), (4, "num_sites", 7.5, -1, 7)]


def test_duration_histogram_computes_bins_per_era(run):
    end_dates = ["1/1/07", "1/30/07", "1/31/07", "3/2/07", "12/31/06"]
    rows = [term(i, 1, "1/1/07", end) for i, end in enumerate(end_dates)] + [
        term(9, 1, "12/31/06", "1/10/07")
    ] * 2
    assert to_sorted_tuples(
        run(exploration.license_duration_histogram, licenses=rows)
    ) == [
        (False, 0, 1, 10, 10, 1, 1),
        (True, 0, 2, 0, 29, 2, 0.5),
        (True, 1, 2, 30, 60, 2, 0.5),
    ]


def test_renewal_history_requires_two_distinct_dated_renewals(run):
    renewals = [(5, "6/1/10"), (5, "1/1/10"), (5, None), (6, "1/1/10"), (6, "never")]
    rows = [
        make_license_row(i, i, issued, license_number=number, **RENEWAL)
        for i, (number, issued) in enumerate(renewals)
    ]
    expected = [
        (i, 5, year, [2010, 2010], 2) for i, year in enumerate([2010, 2010, None])
    ]
    assert (
        to_sorted_tuples(run(lapses.renewal_histories, licenses=rows * 2)) == expected
    )


def test_lapsed_license_is_counted_in_each_of_its_wards(run):
    records = [
        (5, 1, "1/1/12"),
        (5, 2, "12/31/18"),
        (6, 2, "1/1/11"),
        (6, 2, None),
        (7, 3, "1/1/19"),
    ]
    rows = [
        term(i, 1, None, end, license_number=number, ward=ward, **RENEWAL)
        for i, (number, ward, end) in enumerate(records)
    ]
    expected = [(1, 1, 1, 2018, 2018), (2, 3, 2, 2011, 2018), (3, 0, 0, None, None)]
    assert to_sorted_tuples(run(lapses.lapses_by_ward, licenses=rows * 2)) == expected


def test_site_expiring_on_reporting_date_is_not_expired(run):
    end_dates = ["5/31/19", "6/1/19", None]
    rows = [
        term(site, 1, None, end, site=site, **RENEWAL)
        for site, end in enumerate(end_dates)
    ]
    rows += [
        term(8, 2, None, None, **RENEWAL),
        term(9, 2, None, None, site=2, license_status="REV"),
    ]
    assert to_sorted_tuples(
        run(chains.chain_site_status, licenses=rows).drop(
            "account_number", "first_issued"
        )
    ) == [
        (0, date(2019, 5, 31), True, 3, 1),
        (1, date(2019, 6, 1), False, 3, 1),
        (2, None, False, 3, 1),
    ]


def two_sites_in_one_tract():
    """Build tables where account 1 has owners and records in 2010 and 2011; account 2 has no owner or coordinates."""
    coordinates = {"latitude": 0.5, "longitude": 0.5}
    licenses = [
        make_license_row(
            1, 1, "3/1/2010", license_number=7, ssa=4, zip_code="60601.0", **coordinates
        ),
        make_license_row(2, 1, "9/1/2010", license_number=8, ssa=None, zip_code="1.05"),
        make_license_row(
            3, 1, "3/1/11", license_number=7, ssa=0, **coordinates, **RENEWAL
        ),
        make_license_row(4, 2, "3/1/2011", license_number=9, ssa=4),
        make_license_row(5, 1, "soon", license_number=7, **coordinates, **RENEWAL),
    ]
    (shape,) = make_adjacent_tract_tables(["000100"], {})["tract_shapes"]
    survey = {
        "geo_index": "state:01> county:001> tract:000100",
        "year_range": "2010-14",
    }
    monthly_rates = {
        date(2010, 1, 1): 9.0,
        date(2010, 2, 1): 11.0,
        date(2011, 1, 1): 7.0,
    }
    return {
        "licenses": licenses * 2,
        "owners": [
            {"account_number": 1, "owner_last_name": name} for name in ("Oak", "Elm")
        ],
        "tract_shapes": [shape, {**shape, "feature_id": 9, "vintage": 2000}],
        "survey_detail": [
            {**survey, "b01001_001e": "900", "b19013_001e": "-666666666"}
        ],
        "unemployment": [
            {"month_start": month, "u3_rate": rate}
            for month, rate in monthly_rates.items()
        ],
        "metro_output": [
            {"time_period": 2010, "data_value": 100.0},
            {"time_period": 2011, "data_value": 130.0},
        ],
    }


def test_joined_table_uses_attributes_of_first_record_per_site_year(run):
    joined_df = run(assembly.assemble_joined_table, **two_sites_in_one_tract())
    columns = [
        "geoid_2010",
        "total_pop",
        "medhhinc",
        "metro_gdp",
        "u3_ann_avg",
        "which_ssa",
        "in_ssa",
        "num_renewals",
    ]
    assert to_sorted_tuples(joined_df.select("license_id", *columns)) == [
        (1, "01001000100", 900, None, 100, 10, 4, 1, 2),
        (2, "01001000100", 900, None, 100, 10, 4, 1, 2),
        (3, "01001000100", 900, None, 130, 7, 0, 0, 2),
        (4, *[None] * len(columns)),
    ]


def test_cleaning_imputes_means_and_strips_zip_code_float_suffix(run):
    cleaned_df = run(assembly.clean_joined_table, **two_sites_in_one_tract())
    columns = [
        "zip_code",
        "medhhinc",
        "metro_gdp",
        "u3_ann_avg",
        "num_renewals",
        "which_ssa",
    ]
    assert to_sorted_tuples(cleaned_df.select("license_id", *columns)) == [
        (1, "60601", None, 100, 10, 2, 4),
        (2, "1.05", None, 100, 10, 2, 4),
        (3, None, None, 130, 7, 2, 0),
        (4, None, None, 110, 9, 2, 0),
    ]


def test_owner_matching_normalizes_whitespace_and_is_case_sensitive(run):
    # Owner names are synthetic test data.
    names = [
        (1, "Ann", "Oak"),
        (1, " Ann\t", "Oak "),
        (2, None, "Ann  Oak"),
        (2, "ANN", "Oak"),
    ]
    names += [(3, "Business", "Owner"), (3, " ", None)]
    owners = [
        dict(zip(("account_number", "owner_first_name", "owner_last_name"), row))
        for row in names
    ]
    counts = to_sorted_tuples(run(assembly.owner_business_counts, owners=owners))
    assert counts == [
        (1, "Ann Oak", 2, 3, 2),
        (2, "ANN Oak", 1, 1, 1),
        (2, "Ann Oak", 1, 3, 2),
    ]


def test_survey_extract_requires_both_sheets_and_excludes_first_age_band(run):
    def make_sheet_row(name, tract, *values):
        return {
            "sheet": name,
            "geo_id2": tract,
            **{f"hc01_est_vc{10 + i}": text for i, text in enumerate(values)},
        }

    tract_a = "01001000100"
    tract_b = "01001000200"
    tract_c = "01001000300"
    rows = [
        make_sheet_row(name, "Id2", *["Total"] * 6) for name in ("age", "education")
    ]
    rows += [
        make_sheet_row("age", tract_a, "50", "1", "2", "3", "4", "5.5"),
        make_sheet_row("age", tract_a, *"999", "-", *"99"),
    ]
    rows += [
        make_sheet_row("education", tract_a, *"11", share)
        for share in ("20", "30.5", "-666666666")
    ]
    rows += [
        make_sheet_row("age", tract_b, *"11111", "(X)"),
        make_sheet_row("education", tract_b, *"11*"),
        make_sheet_row("age", tract_c, *"111111"),
    ]
    assert to_sorted_tuples(run(census.extract_survey_sheets, survey_sheets=rows)) == [
        (tract_a, 30.5, 15.5),
        (tract_b, None, None),
    ]


def test_feature_summary_interpolates_quartiles_over_finite_values_per_column(run):
    missing = [None, float("nan"), float("inf")]
    rows = make_feature_rows(
        total_pop=[1.0, 3.0, 3.0, 9.0, *missing],
        medhhinc=[5.0, *missing * 2],
        share_ba=[None] * 7,
    )
    summary = {
        name: stats
        for name, *stats in to_sorted_tuples(
            run(profiling.feature_summary, saved_features=rows)
        )
    }
    assert summary["total_pop"] == pytest.approx([4, 4, 12**0.5, 1, 2.5, 3, 4.5, 9])
    assert summary["medhhinc"] == [1, 5, None, *[5] * 5] and summary["share_ba"] == [
        0,
        *[None] * 7,
    ]
    assert len(summary) == 11


def test_category_frequencies_break_ties_by_code_point_and_exclude_nulls(run):
    rows = [
        make_license_row(i, 1, None, state_code=code)
        for i, code in enumerate(["zl", "ZL ", "ZL", "ZL", None])
    ]
    assert to_sorted_tuples(
        run(exploration.category_frequencies, licenses=rows + rows[:1])
    ) == [
        ("state_code", "ZL", 2, 50, 1),
        ("state_code", "ZL ", 1, 25, 2),
        ("state_code", "zl", 1, 25, 3),
    ]


def test_null_profile_distinguishes_missing_empty_and_unparseable_values(run):
    values = [
        ("2/29/2011", float("nan"), " "),
        ("", None, ""),
        (None, 1.0, None),
        ("2/29/12", float("inf"), "a"),
    ]
    rows = [
        make_license_row(i, 1, issued, latitude=lat, city=city)
        for i, (issued, lat, city) in enumerate(values)
    ]
    profile = {
        name: stats
        for name, *stats in to_sorted_tuples(
            run(exploration.license_null_profile, licenses=rows * 2)
        )
    }
    assert len(profile) == 34 and profile["date_issued"] == [4, 1, 0.25, 1, 2]
    assert profile["latitude"] == [4, 2, 0.5, 0, None] and profile["city"] == [
        4,
        1,
        0.25,
        1,
        None,
    ]


def test_chain_share_matches_exact_lowercase_name_and_divides_by_all_records(run):
    account_names = [(1, "ÉCLAT"), (1, "Éclat"), (2, "éclat"), (3, "Éclat "), (3, None)]
    rows = [
        make_license_row(i, account, None, legal_name=name)
        for i, (account, name) in enumerate(account_names)
    ]
    companies = [
        {"list_rank": 1, "company": name} for name in ("Éclat", "ÉCLAT", "Eclat", None)
    ]
    shares_df = run(chains.chain_name_share, licenses=rows * 2, companies=companies)
    assert to_sorted_tuples(shares_df) == [("eclat", 0, 0, 0), ("éclat", 3, 2, 0.6)]


def test_survival_curves_right_censor_open_sites(run):
    terms = [
        ("1/1/10", "1/11/10"),
        ("12/12/18", "1/1/21"),
        ("1/1/10", "1/31/10"),
        ("1/1/10", "1/1/09"),
    ]
    new_license = {"application_type": "ISSUE", "license_description": "Food"}
    rows = [term(i, i, *dates, **new_license) for i, dates in enumerate(terms)]
    rows.append(term(9, 9, "1/1/10", "1/5/10", **{**new_license, **RENEWAL}))
    curve = to_sorted_tuples(
        run(trends.site_survival_curves, licenses=rows * 2).drop("license_description")
    )
    assert [row[:-1] for row in curve] == [
        (0, 4, 1, 0),
        (10, 3, 1, 0),
        (20, 2, 0, 1),
        (30, 1, 1, 0),
    ]
    assert [row[-1] for row in curve] == pytest.approx([0.75, 0.5, 0.5, 0]) and curve[
        -1
    ][-1] == 0


def test_risk_change_compares_same_sites_in_next_available_split(run):
    areas = {1: 0, 2: 5, 3: 5}
    sites = [
        make_license_row(i, i, "1/1/10", ssa=area, latitude=1.0, longitude=1.0)
        for i, area in areas.items()
    ]
    predictions = [
        (1, 1, 0.5),
        (1, 2, 0.25),
        (1, 2, 0.125),
        (1, 3, 0.5),
        (4, 1, 0.375),
        (4, 2, 0.75),
        (4, 3, None),
    ]
    run_metadata = {
        "run_id": "r",
        "run_name": "grid-1",
        "started_at": datetime(2019, 1, 1),
        "model_name": "m",
    }
    rows = [
        {
            **run_metadata,
            "site_number": 1,
            **dict(zip(("split_index", "account_number", "score"), row)),
        }
        for row in predictions
    ]
    assert to_sorted_tuples(
        run(trends.risk_change_by_service_area, licenses=sites, run_scores=rows)
    ) == [
        ("m", 1, 4, 0, 1, 0, 0.5, -0.125, 0),
        ("m", 1, 4, 5, 1, 1, 0.25, 0.5, 0.625),
    ]


def test_trailing_year_holdout_ending_on_leap_day_starts_on_february_28(run):
    issue_dates = [
        "12/31/2014",
        "1/1/2015",
        "2/27/2015",
        "2/28/2015",
        "2/29/2016",
        "2/30/2016",
    ]
    holdouts_df = run(
        splitting.date_holdouts,
        licenses=2
        * [make_license_row(i, 1, issued) for i, issued in enumerate(issue_dates)],
    )
    roles = [
        ("train", "train"),
        ("test", "train"),
        ("test", "train"),
        ("test", "test"),
        ("test", "test"),
    ]
    assert [row[2:] for row in to_sorted_tuples(holdouts_df)] == [
        (fixed, date(2015, 2, 28), recent) for fixed, recent in roles
    ]


def test_median_imputation_averages_middle_values_and_skips_all_null_columns(run):
    rows = make_feature_rows(
        medhhinc=[1.0, 1.0, 4.0, 90.0, None, math.nan, math.inf], share_ba=7 * [None]
    )
    imputed_df = run(preparation.median_imputation, saved_features=rows).select(
        "medhhinc", "share_ba", "missing_count"
    )
    assert to_sorted_tuples(imputed_df) == [
        *((value, None, 1) for value in (1.0, 1.0, 4.0, 90.0)),
        *3 * [(2.5, None, 2)],
    ]


def test_mean_imputation_is_computed_per_train_and_test_set(run):
    rows = make_feature_rows(
        panel_year=[2008, 2008, 2009, 2010, 2010],
        medhhinc=[None, 10.0, 20.0, 60.0, math.nan],
    )
    imputed_df = run(preparation.split_mean_imputation, saved_features=rows).where(
        "row_id IN (0, 4) AND split_index <= 3"
    )
    assert to_sorted_tuples(
        imputed_df.select("row_id", "split_index", "set_role", "medhhinc")
    ) == [
        (0, 1, "train", 10.0),
        (0, 2, "train", 15.0),
        (0, 3, "train", 30.0),
        (4, 1, "test", 60.0),
        (4, 3, "train", 30.0),
    ]


def test_bins_are_right_closed_and_fixed_width_bins_exclude_both_extremes(run):
    rows = make_feature_rows(
        medhhinc=[5e3, 15e3, 15_001.0, 25e3, 26e3],
        total_pop=[0.0, 10.0, 10.5, 100.0, math.inf],
    )
    expected = [(0, None, 1), (1, 1, 1), (2, 2, 2), (3, 2, 10), (4, None, None)]
    assert (
        to_sorted_tuples(run(preparation.feature_bins, saved_features=rows)) == expected
    )


def test_application_type_shares_are_per_year_and_case_sensitive(run):
    applications = [
        (2006, "ISSUE"),
        (2007, "ISSUE"),
        (2007, "RENEW"),
        (2007, "RENEW"),
        (2007, "renew"),
        (2007, None),
    ]
    rows = [
        term(i, 1, f"1/1/{year}", None, application_type=app_type)
        for i, (year, app_type) in enumerate(applications)
    ]
    unmatched_city_row = term(
        9, 1, "1/1/2007", None, application_type="ISSUE", city="Velmarra"
    )
    assert to_sorted_tuples(
        run(
            exploration.licenses_by_type_and_year,
            licenses=[*rows, rows[1], unmatched_city_row],
        )
    ) == [
        ("ISSUE", 2006, 1, 100.0, False),
        ("ISSUE", 2007, 1, 25.0, True),
        ("RENEW", 2007, 2, 50.0, True),
        ("renew", 2007, 1, 25.0, False),
    ]


def test_description_profile_counts_undated_records_and_accounts_with_null_state(run):
    records = [
        (
            1,
            {
                "state_code": "ZL",
                "business_activity": "Food",
                "application_type": "C_CAPA",
            },
        ),
        (2, {"state_code": None}),
        (3, {"state_code": "XX"}),
        (3, {"state_code": "XX"}),
        (4, {"state_code": "QW"}),
    ]
    rows = [
        term(i, account, None, None, license_description="Cafe", **overrides)
        for i, (account, overrides) in enumerate(records)
    ]
    assert to_sorted_tuples(
        run(exploration.license_description_profile, licenses=2 * rows)
    ) == [("Cafe", 4, 3, 0.75, 1, 2)]
