import csv
import json
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from lapsecast.operators.splits import Span, Split
from lapsecast.plans.assembly import license_government_data
from lapsecast.plans.assembly_sql import LICENSE_GOVERNMENT_DATA
from lapsecast.plans.census import unify_census_files
from lapsecast.plans.ingest import (
    geocode_backlog,
    ingest_licenses,
    ingest_tract_shapes,
    place_in_tract_files,
    read_ingested_licenses,
)
from lapsecast.session import run_in_parallel
from lapsecast.sources import filesystem
from lapsecast.sources.geojson import TractFiles, write_tract_geojson
from lapsecast.sources.keyed_table import KeyedTable
from lapsecast.sources.license_csv import (
    PORTAL_HEADER,
    read_license_csv,
    write_license_csv,
)
from lapsecast.sources.outputs import (
    new_version,
    read_output,
    read_report,
    read_or_build_output,
    write_files,
    write_output,
)
from lapsecast.sources.schemas import LICENSE_SCHEMA
from lapsecast.sources.split_store import read_split_set, write_split_sets
from lapsecast.sources.tables import load_table, open_table
from lapsecast.sources.workspace import (
    materialize,
    with_size_stats,
    get_shared_dir,
    temporary_tables,
)
from tests.awkward_data import EDGE_CASE_TEXTS
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    make_df,
    make_license_row,
    sample_dir,
    spark_settings,
    to_sorted_tuples,
    write_tables,
)


def write_csv_file(path: Path, header, rows) -> str:
    with path.open("w", newline="") as file:
        writer = csv.DictWriter(file, header)
        writer.writeheader()
        writer.writerows(rows)
    return str(path)


def test_csv_round_trip_preserves_all_strings_except_empty(spark, tmp_path):
    # Synthetic edge cases that stress CSV quoting and parsing.
    texts = [
        *EDGE_CASE_TEXTS,
        '"',
        '""',
        '\\"',
        '",\n"',
        "\r",
        "\n",
        "\t x ",
        "a\x00b",
        "﻿mark",
        "x" * 70_000,
    ]
    rows = [
        make_license_row(i, 1, "1/1/10", legal_name=text, location_text=text)
        for i, text in enumerate(texts)
    ]
    write_license_csv(
        spark.createDataFrame(make_arrow_table("licenses", rows)),
        str(tmp_path / "export"),
    )
    expected = [
        {name: value if value != "" else None for name, value in row.items()}
        for row in rows
    ]
    assert_same_rows(
        read_license_csv(spark, str(tmp_path / "export")),
        make_arrow_table("licenses", expected),
    )


def test_ingest_quarantines_invalid_records_and_is_idempotent(spark, tmp_path):
    rows = [
        *[make_license_row(1, 1, "1/2/10", zip_code="00501.0")] * 2,
        make_license_row(2, 1, "pending", zip_code="7.0"),
        make_license_row(3, 1, "1/2/10", term_start_date="1/2/2030"),
        make_license_row(4, 1, "1/2/10", term_expiration_date="never"),
    ]
    extract_path = write_csv_file(tmp_path / "extract.csv", LICENSE_SCHEMA, rows)
    output_dir = str(tmp_path / "out")
    for _ in range(2):
        validation_results = to_sorted_tuples(
            ingest_licenses(spark, extract_path, output_dir).select(
                "license_id", "zip_code", "verdict"
            )
        )
        assert validation_results == [
            (1, "00501", "ok"),
            (2, "7", "quarantined"),
            (3, None, "suspect"),
            (4, None, "suspect"),
        ]
    typed_df, quarantine_df = read_ingested_licenses(spark, output_dir)
    assert typed_df.count() == 3 and set(LICENSE_SCHEMA) < set(typed_df.columns)
    assert to_sorted_tuples(quarantine_df.select("date_issued", "zip_code")) == [
        ("pending", "7.0")
    ]


@pytest.mark.parametrize(
    "header",
    [[*LICENSE_SCHEMA, "extra"], sorted(LICENSE_SCHEMA), list(LICENSE_SCHEMA)[:-1]],
)
def test_ingest_rejects_mismatched_header(spark, tmp_path, header):
    extract_path = write_csv_file(
        tmp_path / "extract.csv", header, [make_license_row(1, 1, "1/2/10")]
    )
    with pytest.raises(Exception, match="CSV header"):
        ingest_licenses(spark, extract_path, str(tmp_path / "out"))
    with pytest.raises(FileNotFoundError):
        read_ingested_licenses(spark, str(tmp_path / "out"))


def test_reads_csv_with_portal_header(spark, tmp_path):
    row = {
        "ID": "7-2010",
        "LICENSE ID": 5,
        "ACCOUNT NUMBER": 1,
        "SITE NUMBER": 2,
        "DATE ISSUED": "1/2/10",
    }
    csv_path = write_csv_file(tmp_path / "portal.csv", PORTAL_HEADER, [row])
    licenses_df = read_license_csv(spark, csv_path, portal_header=True)
    assert to_sorted_tuples(
        licenses_df.select("license_id", "record_code", "date_issued")
    ) == [(5, "7-2010", "1/2/10")]


def test_geocode_backlog_is_written_as_csv_with_header(spark, tmp_path):
    rows = [
        make_license_row(1, 1, None, address="1 Main St"),
        make_license_row(2, 1, None, latitude=0.0),
    ]
    geocode_backlog(
        spark, write_tables(tmp_path / "data", licenses=rows), str(tmp_path / "out")
    )
    csv_rows = [
        row
        for file in tmp_path.rglob("*.csv")
        for row in csv.DictReader(file.read_text().splitlines())
    ]
    assert [(row["license_id"], row["address"]) for row in csv_rows] == [
        ("1", "1 Main St")
    ]


def test_geojson_export_is_valid_and_ingest_tolerates_bad_geometry(
    spark, awkward_dir, tmp_path
):
    shapes_df = load_table(spark, awkward_dir, "tract_shapes")
    write_tract_geojson(shapes_df, str(tmp_path / "export"))
    for file in (tmp_path / "export").rglob("part-*"):
        assert (
            len(
                {
                    feature["properties"]["vintage"]
                    for feature in json.loads(file.read_text())["features"]
                }
            )
            == 1
        )
    ingested_df = ingest_tract_shapes(
        spark, str(tmp_path / "export"), str(tmp_path / "out")
    )
    assert read_report(spark, f"{tmp_path}/out/shapes_report") == {
        "features": shapes_df.count(),
        "unreadable": 5,
    }
    triangle_df = ingested_df.where("feature_id = -1").drop(
        "feature_id", "vintage", "geoid"
    )
    assert to_sorted_tuples(triangle_df) == [(True, 1, 0, 4, -110, -100, 43.004, 50)]
    assert "rings" in read_output(spark, f"{tmp_path}/out/tract_shapes").columns


def test_assigns_licenses_to_official_tracts_and_rejects_missing_keys(spark, tmp_path):
    def write_feature_collection(filename, *properties):
        square = {
            "type": "Polygon",
            "coordinates": [[[0, 0], [2, 0], [2, 2], [0, 2], [0, 0]]],
        }
        features = [
            {"type": "Feature", "properties": props, "geometry": square}
            for props in properties
        ]
        (tmp_path / filename).write_text(
            json.dumps({"type": "FeatureCollection", "features": features})
        )
        return str(tmp_path / filename)

    rows = [
        make_license_row(license_id, 1, None, latitude=1.0, longitude=longitude)
        for license_id, longitude in ((7, 1.0), (8, 1.5), (9, 5.0))
    ]
    data_dir = write_tables(tmp_path / "data", licenses=rows * 2)
    valid_props = {"GEOID": "01002000300", "TRACTCE": "000300"}
    assigned_df = place_in_tract_files(
        spark,
        data_dir,
        [
            TractFiles(
                write_feature_collection("good.json", valid_props, valid_props),
                ["GEOID"],
                2010,
            )
        ],
    )
    assert to_sorted_tuples(assigned_df) == [(2010, "01002000300", 2, 2, 1, 7)]
    null_key_files = TractFiles(
        write_feature_collection("bad.json", valid_props, {"GEOID": None}),
        ["GEOID"],
        2010,
    )
    for files in ([null_key_files], str(tmp_path / "good.json")):
        with pytest.raises(
            Exception, match=r"\.json has a feature without its tract key"
        ):
            ingest_tract_shapes(spark, files)


def test_large_csv_is_splittable_in_single_line_mode(spark, tmp_path):
    licenses_df = load_table(spark, sample_dir("sf0.001"), "licenses").where(
        r"concat_ws('', *) NOT RLIKE '[\n\r]'"
    )
    write_license_csv(licenses_df.coalesce(1), str(tmp_path / "export"))
    with spark_settings(spark, {"spark.sql.files.maxPartitionBytes": 50_000}):
        single_line_df, multiline_df = (
            read_license_csv(spark, str(tmp_path / "export"), single_line=flag)
            for flag in (True, False)
        )
        assert single_line_df.rdd.getNumPartitions() > 3
        assert_same_rows(single_line_df, multiline_df)


def test_interrupted_write_preserves_previous_output(spark, tmp_path):
    path = str(tmp_path / "table")
    write_output(spark.range(2), path)
    with pytest.raises(InterruptedError), new_version(spark, path) as folder:
        write_files(spark.range(5), folder)
        raise InterruptedError
    assert read_output(spark, path).count() == 2
    assert (
        read_or_build_output(
            spark, path, lambda: pytest.fail("a finished table was built again")
        ).count()
        == 2
    )
    write_output(spark.range(3), path)
    assert open_table(spark, path).count() == 3


def test_partitioned_output_preserves_column_types_even_when_empty(spark, tmp_path):
    source_df = make_df(spark, "code string, n int", [("007", 1)])
    for df in (source_df, source_df.limit(0)):
        write_output(df, str(tmp_path), partition_by=["code"])
        assert_same_rows(read_output(spark, str(tmp_path)), df)


def test_keyed_table_upserts_are_idempotent_and_compacted(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], max_change_sets=2)
    expected = {}
    for batch_id in range(5):
        changes = {batch_id: "new", 0: None if batch_id == 4 else f"changed {batch_id}"}
        table.upsert(make_df(spark, "key int, value string", changes.items()), batch_id)
        table.upsert(
            make_df(spark, "key int, value string", [(0, "replayed")]), batch_id
        )
        expected |= changes
    assert dict(to_sorted_tuples(table.read())) == expected
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2
    assert [Path(folder).name[:9] for folder in table.superseded_folders()] == [
        "v00000003",
        "v00000002",
        "v00000001",
    ]


def test_overlapping_split_sets_are_stored_once_and_read_independently(spark, tmp_path):
    days = [date(2010, 1, day) for day in range(1, 11)]
    splits = [
        Split("a", Span(days[1], days[3]), Span(days[1], days[5])),
        Split("b", Span(end=days[2]), Span(start=days[8])),
    ]
    stored_df = write_split_sets(
        make_df(spark, "day date", zip([*days, None])), "day", splits, str(tmp_path)
    )
    assert stored_df.count() == 8
    expected = {
        (1, "train"): days[1:4],
        (1, "test"): days[1:6],
        (2, "train"): days[:3],
        (2, "test"): days[8:],
    }
    for key, expected_days in expected.items():
        assert to_sorted_tuples(read_split_set(spark, str(tmp_path), *key)) == list(
            zip(expected_days)
        )


def test_intermediate_tables_are_written_to_session_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in file for file in materialize(spark.range(3)).inputFiles()
    )
    assert not with_size_stats(spark.range(3)).inputFiles()
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": 1}):
        assert with_size_stats(spark.range(3)).inputFiles()


def test_temporary_tables_cleans_up_only_tables_created_in_scope(spark, tmp_path):
    outer_df = materialize(spark.range(3))
    with temporary_tables(spark):
        (inner_df,) = run_in_parallel(spark, [lambda: materialize(outer_df)])
        temp_files = inner_df.inputFiles()
        output_df = write_output(inner_df, str(tmp_path))
    assert temp_files and not any(filesystem.exists(spark, file) for file in temp_files)
    assert outer_df.count() == output_df.count() == 3


def test_local_session_creates_checkpoint_dir_when_unset():
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="local[4]",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    assert [
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))
    ] == checkpoint_dirs and Path(checkpoint_dirs[0]).is_dir()


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_session_requires_checkpoint_dir(master):
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)
