"""Tests that incremental loads process only the affected rows of a stored table and match a full rebuild."""

import pytest

from lapsecast.operators.records import license_records
from lapsecast.sources.keyed_table import KeyedTable
from lapsecast.streaming import label_refresh
from lapsecast.streaming.label_refresh import IncrementalPanel
from tests.support import (
    make_arrow_table,
    get_executed_plan,
    make_df,
    make_license_row,
    spark_settings,
    to_sorted_tuples,
)


def records(spark, site_years):
    rows = [
        make_license_row(i, account, f"1/1/{year}", site)
        for i, (account, site, year) in enumerate(site_years)
    ]
    return license_records(spark.createDataFrame(make_arrow_table("licenses", rows)))


def expected_panel_rows(site_years):
    cutoff_year, rows = max(year for *_, year in site_years) - 2, []
    for site in {site_year[:2] for site_year in site_years}:
        years = [site_year[2] for site_year in site_years if site_year[:2] == site]
        lapse_year = max(years) + 1
        rows += [
            (*site, year, int(year == lapse_year))
            for year in range(min(years), min(lapse_year, cutoff_year) + 1)
        ]
    return sorted(
        (*row[:3], sum(other[::2] == row[::2] for other in rows), row[3])
        for row in rows
    )


def test_matching_returns_latest_rows_and_pushes_down_key_range(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["month", "area"])
    schema = "area string, month int, total int"
    table.upsert(
        make_df(
            spark,
            schema,
            [("a", 1, 10), ("a", 2, 20), ("b", 2, 21), ("a", 3, 30), ("a", 4, 40)],
        ),
        0,
    )
    table.upsert(make_df(spark, schema, [("a", 2, 22), ("a", None, 0)]), 1)
    months = make_df(spark, "month int", [(2,), (2,), (4,), (None,)])
    expected = [("a", 2, 22), ("a", 4, 40), ("b", 2, 21)]

    assert to_sorted_tuples(table.matching(months)) == expected
    assert "GreaterThanOrEqual(month,2), LessThanOrEqual(month,4)" in get_executed_plan(
        table.matching(months)
    )
    assert to_sorted_tuples(table.matching(months.where("month = 9"))) == []
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert to_sorted_tuples(table.matching(months)) == expected


def test_incremental_merge_matches_full_rebuild_and_skips_unaffected_accounts(
    spark, tmp_path, monkeypatch
):
    recomputed_accounts = []
    labelled_panel = label_refresh.labelled_panel

    def labelled_panel_spy(sites, *args):
        recomputed_accounts.append({row.account_number for row in sites.collect()})
        return labelled_panel(sites, *args)

    monkeypatch.setattr(label_refresh, "labelled_panel", labelled_panel_spy)
    initial_batch = [
        (1, 1, 2005),
        (2, 1, 2012),
        (3, 1, 2013),
        (4, 1, 2010),
        (4, 1, 2015),
        (5, 1, 2008),
        (6, 1, 2003),
    ]
    late_batch = [(4, 2, 2011), (5, 1, 2006)]
    next_year_batch = [(1, 1, 2016)]
    panel = IncrementalPanel(spark, str(tmp_path))
    history = []
    for batch_id, batch in enumerate([initial_batch, late_batch, [], next_year_batch]):
        panel.merge(records(spark, batch), batch_id)
        history += batch
        assert to_sorted_tuples(
            panel.read().drop("added_in", "changed_in")
        ) == expected_panel_rows(history)
    assert recomputed_accounts[1:] == [{4, 5}, set(), {1, 3, 4}]


def test_batch_interrupted_between_table_upserts_must_be_replayed(
    spark, tmp_path, monkeypatch
):
    panel = IncrementalPanel(spark, str(tmp_path))
    original_upsert = KeyedTable.upsert
    batch_1 = [(1, 1, 2010), (2, 1, 2015)]
    batch_2 = [(1, 2, 2011)]

    def fail_sites_upsert(table, changes, batch):
        if table.path.endswith("sites"):
            raise InterruptedError
        original_upsert(table, changes, batch)

    panel.merge(records(spark, []), 0)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "upsert", fail_sites_upsert)
        panel.merge(records(spark, batch_1), 1)
    with pytest.raises(ValueError, match="load 1 was stopped"):
        panel.merge(records(spark, batch_2), 2)
    panel.merge(records(spark, batch_1), 1)
    panel.merge(records(spark, batch_2), 2)
    assert to_sorted_tuples(
        panel.read().drop("added_in", "changed_in")
    ) == expected_panel_rows(batch_1 + batch_2)
