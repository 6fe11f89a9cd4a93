"""Tests for panels and features, using small license histories with hand-computed expected values."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from lapsecast.operators.dummies import (
    indicator_column_names,
    index_vocabulary,
    one_hot_encode,
    expand_indicators,
)
from lapsecast.operators.features import FeatureBuilder
from lapsecast.operators.generators import GENERATORS
from lapsecast.operators.neighborhood import AreaCountFeature
from lapsecast.operators.panel import labelled_panel
from lapsecast.operators.records import filter_dated, license_records
from lapsecast.operators.sites import summarize_sites
from lapsecast.operators.splits import Span, Split
from lapsecast.plans.assembly import assemble, assign_licenses_to_tracts
from lapsecast.sources.outputs import read_report
from lapsecast.sources.schemas import LICENSE_SCHEMA, SCHEMAS
from tests.support import (
    make_arrow_table,
    make_df,
    make_license_row,
    read_rows,
    to_sorted_tuples,
    write_tables,
)


def make_site_history(spark, years_by_site):
    """Build license records for co-located sites, issued on July 1 of each given year; ``ward`` also holds the year."""
    site_years = [
        (site, year) for site, years in years_by_site.items() for year in years
    ]
    defaults = {
        "latitude": 1.0,
        "longitude": 1.0,
        "zip_code": "1",
        "application_type": "RENEW",
        "license_status": "AAI",
    }
    rows = [
        make_license_row(
            i,
            account,
            f"7/1/{year}",
            site,
            ward=year,
            city=f"town {account}",
            **defaults,
        )
        for i, ((account, site), year) in enumerate(site_years)
    ]
    return license_records(
        spark.createDataFrame(make_arrow_table("licenses", rows + rows[:1]))
    )


def test_nonrenewal_is_labelled_in_year_after_last_license(spark):
    records = make_site_history(
        spark,
        {(1, 1): [2010, 2012], (1, 2): [2012, 2015], (2, 1): [2014], (3, 1): [2016]},
    )
    assert to_sorted_tuples(labelled_panel(summarize_sites(filter_dated(records)))) == [
        (1, 1, 2010, 1, 0),
        (1, 1, 2011, 1, 0),
        (1, 1, 2012, 2, 0),
        (1, 1, 2013, 2, 1),
        (1, 2, 2012, 2, 0),
        (1, 2, 2013, 2, 0),
        (1, 2, 2014, 1, 0),
        (2, 1, 2014, 1, 0),
    ]


def test_train_and_test_sets_use_only_records_in_their_date_range(spark):
    records = make_site_history(
        spark, {(1, 1): [2009, 2010, 2014], (2, 1): [2013], (3, 1): [2015]}
    )
    start = date(2009, 7, 2)
    split = Split(
        "one", Span(start, date(2013, 12, 31)), Span(start, date(2015, 12, 31))
    )
    split_df = FeatureBuilder(["ward"], area_counts=()).split_sets(records, [split])
    assert to_sorted_tuples(
        split_df.select(
            "set_role",
            "account_number",
            "panel_year",
            "not_renewed_2yrs",
            "ward",
            "dummies",
        )
    ) == [
        ("test", 1, 2013, 0, None, ["city=town 1", "which_ssa=0"]),
        ("test", 2, 2013, 0, None, ["which_ssa=0"]),
        ("train", 1, 2010, 0, None, ["city=town 1", "which_ssa=0"]),
        ("train", 1, 2011, 1, 2010, ["city=town 1", "which_ssa=0"]),
    ]


def test_area_counts_and_generators_with_and_without_leakage(spark):
    records = make_site_history(
        spark, {(1, 1): [2010], (2, 1): [2010, 2011], (3, 1): [2014]}
    )
    area_counts = [
        AreaCountFeature("zip_code", "with_self"),
        AreaCountFeature("zip_code", "others", exclude_self=True),
        AreaCountFeature("zip_code", "lagged", lag_years=1),
    ]
    builder = FeatureBuilder((), area_counts, list(GENERATORS.values()))
    generated_columns = ["num_not_renewed_1km", "failed_last_year", "prior_renewals"]
    columns = ["panel_year", "with_self", "others", "lagged", *generated_columns]
    assert to_sorted_tuples(
        builder.training_table(records).where("account_number = 2").select(columns)
    ) == [
        (2010, 0, 0, 0, 0, 0, 0),
        (2011, 1, 1, 0, 1, 0, 1),
        (2012, 1, 0, 1, 1, 1, 2),
    ]


def test_scoring_features_use_only_nonrenewals_known_as_of_scoring_year(spark):
    records = make_site_history(
        spark, {(1, 1): [2015], (2, 1): [2016], (3, 1): [2017], (4, 1): [2019]}
    )
    area_counts = [
        AreaCountFeature("zip_code", f"lag_{years}", lag_years=years)
        for years in range(3)
    ]
    df = FeatureBuilder(
        ["ward"], area_counts, [GENERATORS["earlier_nonrenewals"]]
    ).scoring_table(records, 2018, Span())
    columns = [
        "account_number",
        "ward",
        "lag_0",
        "lag_1",
        "lag_2",
        "failed_past_two_years",
    ]
    assert to_sorted_tuples(df.select(columns)) == [(3, 2017, 0, 0, 1, 1)]


@pytest.mark.parametrize(
    "generator, complaint",
    [
        (
            lambda panel, records, keys: records.select(
                *keys, "account_number", "license_id"
            ),
            "more than one row",
        ),
        (
            lambda panel, records, keys: records.groupBy("account_number").count(),
            "must return",
        ),
        (
            lambda panel, records, keys: records.groupBy(*keys).agg(
                F.max("city").alias("city")
            ),
            "has already",
        ),
    ],
)
def test_rejects_invalid_generator_output(spark, generator, complaint):
    records = make_site_history(spark, {(1, 1): [2010, 2011], (2, 1): [2015]})
    with pytest.raises(Exception, match=complaint):
        FeatureBuilder((), (), [generator]).split_sets(
            records, [Split("all", Span(), Span())]
        ).collect()


def test_train_vocabulary_determines_test_columns(spark):
    train = make_df(spark, "city string, area int", [("b", 10), ("B", 9), (None, 9)])
    test = make_df(spark, "city string, area int", [("b", 9), ("new", None)])
    vocabulary = index_vocabulary(train, ["city", "area"])
    assert to_sorted_tuples(one_hot_encode(test, vocabulary, ["city", "area"])) == [
        ("b", 9, 4, [1, 2]),
        ("new", None, 4, []),
    ]
    wide_df = expand_indicators(
        one_hot_encode(test, vocabulary, ["city", "area"]),
        [],
        indicator_column_names(vocabulary),
    )
    assert wide_df.columns == [
        "city_B",
        "city_%62",
        "area_9",
        "area_10",
    ] and to_sorted_tuples(wide_df) == [(0, 0, 0, 0), (0, 1, 1, 0)]


def test_resumed_assembly_reuses_completed_stages(spark, awkward_dir, tmp_path):
    tables = {name: read_rows(awkward_dir, name) for name in SCHEMAS}
    data_dir = write_tables(tmp_path / "data", **tables)
    output_dir = tmp_path / "out"
    # Deliberately corrupt this file so that the stage reading it fails.
    (tmp_path / "data" / "survey_detail.parquet").write_text("not Parquet")
    with pytest.raises(Exception, match="survey_detail"):
        assemble(spark, data_dir, str(output_dir))
    assert not list(output_dir.glob("joined/*/_COMPLETE"))

    joined_df = assemble(spark, awkward_dir, str(output_dir))
    assert (
        set(LICENSE_SCHEMA) < set(joined_df.columns)
        and joined_df.where("medhhinc IS NOT NULL").count() > 500
    )
    for stage in (
        "point_tracts",
        "macro_series",
        "license_tracts",
        "license_attributes",
    ):
        assert len(list(output_dir.glob(f"{stage}/v*"))) == 1


def test_records_without_a_tract_are_reported(spark, awkward_dir, tmp_path):
    matched_count = assign_licenses_to_tracts(spark, awkward_dir, str(tmp_path)).count()
    record_count = len(
        {row["license_id"] for row in read_rows(awkward_dir, "licenses")}
    )
    report = read_report(spark, f"{tmp_path}/license_tracts_report")
    assert report == {
        "records": record_count,
        "without_tract": record_count - matched_count,
    }
