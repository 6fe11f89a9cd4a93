"""Tests for the side outputs that jobs write in addition to their returned DataFrames."""

from collections import Counter
from urllib.parse import unquote

import yaml

from lapsecast.operators.dummies import one_hot_encode
from lapsecast.operators.features import DUMMY_COLUMNS
from lapsecast.plans import features, history, ingest, lapses, panel, splitting
from lapsecast.plans.features_sql import BALANCED_DUMMIES
from lapsecast.sources.outputs import read_output, read_report
from lapsecast.sources.schemas import LICENSE_SCHEMA
from lapsecast.sources.split_store import read_split_set
from tests.support import (
    make_df,
    make_license_row,
    run_duckdb_sql,
    to_sorted_tuples,
    write_tables,
)


def test_reports_sites_with_multiple_locations(spark, tmp_path):
    locations = [(1, 1.0), (1, 2.0), (2, 1.0), (2, 1.0)]
    rows = [
        make_license_row(i, site, "1/1/10", latitude=latitude, longitude=0.0)
        for i, (site, latitude) in enumerate(locations)
    ]
    panel.site_locations(
        spark, write_tables(tmp_path / "data", licenses=rows), str(tmp_path)
    )
    assert read_report(spark, f"{tmp_path}/site_locations_report") == {
        "sites": 2,
        "with_several_locations": 1,
    }


def test_writes_full_lapsed_records_and_yearly_counts(spark, awkward_dir, tmp_path):
    lapsed_df = lapses.lapsed_license_records(spark, awkward_dir, str(tmp_path))
    counts_by_year = Counter(
        year
        for _, year in set(
            to_sorted_tuples(lapsed_df.select("license_number", "lapse_year"))
        )
    )
    assert (
        dict(to_sorted_tuples(read_output(spark, f"{tmp_path}/lapses_per_year")))
        == counts_by_year
    )
    assert set(LICENSE_SCHEMA) - set(
        read_output(spark, f"{tmp_path}/lapsed_records").columns
    ) == {"location_text"}


def test_saved_vocabulary_encodes_new_data(spark, awkward_dir, tmp_path):
    width = features.balanced_dummies(spark, awkward_dir, str(tmp_path)).first().width
    new_df = make_df(
        spark,
        "city string, state_code string, which_ssa int",
        [("VELMARRA", "unheard of", 0)],
    )
    encoded_row = one_hot_encode(
        new_df, read_output(spark, f"{tmp_path}/vocabulary"), DUMMY_COLUMNS
    ).first()
    assert (encoded_row.width, len(encoded_row.hot)) == (width, 2)


def test_temporal_splits_support_custom_date_column(spark, tmp_path):
    rows = [
        make_license_row(i, 1, "1/1/12", approved_date=day)
        for i, day in enumerate(["1/31/10", "2/1/10", "soon"])
    ]
    split = {"train": {"end": "01/31/2010"}, "test": {"start": "01/31/2010"}}
    (tmp_path / "splits.yml").write_text(
        yaml.safe_dump({"split_column": "approved", "splits": [split]})
    )
    data_dir = write_tables(tmp_path / "data", licenses=rows * 2)
    summary_df = splitting.temporal_splits(
        spark, data_dir, str(tmp_path), str(tmp_path / "splits.yml")
    )
    split_sizes = to_sorted_tuples(
        summary_df.select("split_name", "set_role", "records")
    )
    assert split_sizes == [("split 0", "test", 2), ("split 0", "train", 1)]
    assert to_sorted_tuples(
        read_split_set(spark, f"{tmp_path}/split_records", 1, "test").select(
            "license_id"
        )
    ) == [(0,), (1,)]


def test_combines_only_runs_matching_name_pattern(spark, awkward_dir, tmp_path):
    history.combine_run_evaluations(spark, awkward_dir, str(tmp_path))
    assert len(list(tmp_path.glob("evaluations/v*/run=grid-8/*.csv"))) == 1
    combined_df = read_output(spark, f"{tmp_path}/combined_evaluations")
    assert {name for (name,) in to_sorted_tuples(combined_df.select("run_name"))} == {
        f"grid-{number}" for number in (1, 2, 3, 4, 7)
    }
    assert {"recall_at_5bp", "f1_at_9000bp"} < set(combined_df.columns)


def test_wide_dummies_use_distinct_columns_for_edge_case_values(
    spark, awkward_dir, empty_dir, tmp_path
):
    wide_rows = features.wide_location_dummies(
        spark, awkward_dir, str(tmp_path)
    ).collect()
    vocabulary_df = read_output(spark, f"{tmp_path}/vocabulary").orderBy("position")
    dummy_names = [f"{column}_{value}" for column, value, _ in vocabulary_df.collect()]
    expected = [
        (
            *key,
            "".join(str(int(i in active_indices)) for i in range(width)),
            [dummy_names[i] for i in active_indices],
        )
        for *key, width, active_indices in to_sorted_tuples(
            run_duckdb_sql(BALANCED_DUMMIES, awkward_dir)
        )
    ]
    assert sorted(map(tuple, wide_rows)) == expected
    assert [
        unquote(name)
        for name in read_output(spark, f"{tmp_path}/wide_test").columns[3:]
    ] == dummy_names
    assert features.wide_location_dummies(spark, empty_dir).collect() == []


def test_geocodes_known_addresses_and_reports_unmatched(spark, tmp_path):
    locations = [("1 Main", 1.0), ("1 MAIN", 1.0), (" 1  main", 2.0)]
    locations += [("1 main\t", None), ("2 Main", None), ("[withheld]", None)]
    rows = [
        make_license_row(
            i,
            1,
            None,
            address=address,
            city="X",
            state_code="y",
            latitude=coord,
            longitude=coord,
        )
        for i, (address, coord) in enumerate(locations)
    ]
    data_dir = write_tables(tmp_path / "data", licenses=rows + rows[2:] * 3)
    ingest.geocode_from_known_addresses(spark, data_dir, str(tmp_path))
    geocoded_df = read_output(spark, f"{tmp_path}/geocoded_licenses").select(
        "license_id", "latitude", "is_geocoded"
    )
    assert to_sorted_tuples(geocoded_df) == [
        (i, latitude, i == 3) for i, latitude in enumerate([1, 1, 2, 1, None, None])
    ]
    assert to_sorted_tuples(read_output(spark, f"{tmp_path}/unmatched_addresses")) == [
        ("2 MAIN", "X", "Y")
    ]
    assert read_report(spark, f"{tmp_path}/geocoding_report") == {
        "no_address": 1,
        "unmatched": 1,
        "matched": 1,
    }
