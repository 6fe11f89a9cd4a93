"""Tests for summarizing sites over multiple date ranges at once."""

from datetime import date

from lapsecast.operators.records import load_records
from lapsecast.operators.sites import SPAN_COLUMN, summarize_sites
from lapsecast.operators.splits import Span
from tests.support import (
    get_executed_plan,
    make_license_row,
    to_sorted_tuples,
    write_tables,
)


def test_no_shuffle_after_exploding_sites_by_date_range(spark, tmp_path):
    activity_by_year = {
        2010: None,
        2011: "Retail FOOD",
        2012: "Health Club",
        2013: "Food and Hair",
    }
    licenses = [
        make_license_row(year, 1, f"1/1/{year}", business_activity=activity)
        for year, activity in activity_by_year.items()
    ]
    records_df = load_records(spark, write_tables(tmp_path, licenses=licenses))
    sites_df = summarize_sites(
        records_df,
        activities=True,
        spans=[Span(end=date(year, 12, 31)) for year in activity_by_year],
    )
    assert to_sorted_tuples(
        sites_df.select(
            SPAN_COLUMN, "last_year", "has_food", "has_hair", "has_health_club"
        )
    ) == [
        (0, 2010, None, None, None),
        (1, 2011, True, False, False),
        (2, 2012, True, False, True),
        (3, 2013, True, True, True),
    ]
    plan_after_explode, _ = get_executed_plan(sites_df).split(
        f"Generate explode({SPAN_COLUMN}"
    )
    assert "Exchange" not in plan_after_explode
