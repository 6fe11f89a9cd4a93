"""Tests for the panel and its derived features, using a small sample town with hand-computed expected values."""

import pytest

from lapsecast.plans import lapses, neighborhood, panel
from tests.support import make_license_row, to_sorted_tuples, write_tables

RENEWAL = {"application_type": "RENEW", "license_status": "AAI"}
# Site keys are (account number, site number). The first three sites close in 2012, 2012 and 2013.
CAFE = (1, 1)
CART = (2, 1)
BAR = (3, 1)
SHOP = (4, 1)
BRANCH = (4, 2)
YEARS = {
    CAFE: (2011, 2012),
    CART: (2011, 2012),
    BAR: (2011, 2013),
    SHOP: (2011, 2014),
    BRANCH: (2012, 2014),
}
PANEL = [
    (*site, year)
    for site, (first, last) in YEARS.items()
    for year in range(first, last + 1)
]


def at(km_north, zip_code):
    return {
        "latitude": 40 + km_north / 111.195,
        "longitude": 10.0,
        "zip_code": zip_code,
        "address": "1 MAIN ST",
    }


@pytest.fixture(scope="module")
def town(tmp_path_factory):
    rows = [
        make_license_row(1, 1, "3/1/2011", business_activity="Food", **at(0, "20040")),
        make_license_row(2, 2, "3/1/2011", business_activity="Food"),
        make_license_row(
            3, 3, "3/1/2011", business_activity="Food | Drink", **at(0.9, "20040.0")
        ),
        make_license_row(
            4, 3, "3/1/2012", business_activity="Drink", **at(0.9, "20040.0")
        ),
        make_license_row(
            5,
            4,
            "3/1/2011",
            approved_date="3/4/2011",
            business_activity="Shoes",
            **at(1.5, "20040-1234")
        ),
        make_license_row(
            6,
            4,
            "3/11/2012",
            approved_date="3/1/2012",
            **RENEWAL,
            **at(1.5, "20040-1234")
        ),
        make_license_row(
            7, 4, "3/1/2013", application_type="C_LOC", **at(1.5, "20040-1234")
        ),
        make_license_row(8, 4, "3/1/2015", **RENEWAL, **at(1.5, "20040-1234")),
        make_license_row(
            9, 4, "3/1/2012", site=2, application_type="C_EXPA", **at(30, "20040")
        ),
        make_license_row(10, 4, "3/1/2016", site=2, **at(30, "20040")),
        make_license_row(
            11, 5, "3/1/2011", term_expiration_date=None, **at(0, "20040")
        ),
        make_license_row(12, 2, "2/30/2014", business_activity="Undated"),
        make_license_row(13, 2, "1/1/2019", business_activity="Too late"),
    ]
    return write_tables(
        tmp_path_factory.mktemp("town"), licenses=[*rows, rows[0], rows[5]]
    )


def non_default_values(defaults, df):
    """Assert that ``df`` covers the whole panel and return its non-default values, keyed by (site, year)."""
    rows = to_sorted_tuples(df)
    assert [row[:3] for row in rows] == PANEL
    return {(row[:2], row[2]): row[3:] for row in rows if row[3:] != defaults}


def test_nonrenewal_is_labelled_in_year_after_last_observed_record(spark, town):
    nonrenewals = dict.fromkeys([(CAFE, 2012), (CART, 2012), (BAR, 2013)], (1, 1))
    multi_site = {
        (site, year): (2, 0) for site in (SHOP, BRANCH) for year in (2012, 2013, 2014)
    }
    assert (
        non_default_values((1, 0), panel.business_year_labels(spark, town))
        == nonrenewals | multi_site
    )


def test_zip_nonrenewal_counts_including_and_excluding_self(spark, town):
    assert non_default_values(
        (0, 0), neighborhood.nonrenewals_in_zip(spark, town).drop("zip_code")
    ) == {
        (CAFE, 2012): (1, 0),
        (BAR, 2012): (1, 1),
        (BRANCH, 2012): (1, 1),
        (BAR, 2013): (1, 0),
        (BRANCH, 2013): (1, 1),
    }


def test_neighbors_within_one_km_include_self(spark, town):
    assert non_default_values(
        (0, 1), neighborhood.nonrenewals_within_radius(spark, town)
    ) == {
        (CAFE, 2011): (0, 2),
        (CAFE, 2012): (1, 1),
        (CART, 2011): (0, 0),
        (CART, 2012): (0, 0),
        (BAR, 2011): (0, 3),
        (BAR, 2012): (1, 2),
        (BAR, 2013): (1, 1),
        (SHOP, 2011): (0, 2),
        (SHOP, 2012): (0, 2),
        (SHOP, 2013): (1, 1),
    }


def test_prior_nonrenewals_within_one_mile_use_two_year_lookback(spark, town):
    counts = non_default_values(
        (0, 0), neighborhood.prior_nonrenewals_nearby(spark, town)
    )
    assert counts == {(BAR, 2013): (1, 1), (SHOP, 2013): (1, 1), (SHOP, 2014): (1, 2)}


def test_site_history_uses_only_deduplicated_records_from_prior_years(spark, town):
    assert non_default_values(
        (0, False, False, 0), panel.site_history_features(spark, town)
    ) == {
        **{
            (site, first): (0, False, False, None) for site, (first, _) in YEARS.items()
        },
        (SHOP, 2012): (0, False, False, -3),
        (SHOP, 2013): (1, False, False, 10),
        (SHOP, 2014): (1, True, False, 10),
        (BRANCH, 2013): (0, False, True, 0),
        (BRANCH, 2014): (0, False, True, 0),
    }


def test_nonrenewed_site_is_counted_once_per_distinct_activity_string(spark, town):
    expected = [
        ("Drink", 1, 25.0, 2),
        ("Food", 2, 50.0, 1),
        ("Food | Drink", 1, 25.0, 3),
    ]
    assert to_sorted_tuples(lapses.nonrenewals_by_activity(spark, town)) == expected
