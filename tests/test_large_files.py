"""Tests for reading a single CSV or GeoJSON file in parallel splits. All test data is synthetic."""

import csv
import json
import random
import subprocess
import sys
from pathlib import Path

import pytest
from pyspark.sql.functions import spark_partition_id

from lapsecast.sources import large_csv
from lapsecast.sources.csv_files import read_csv
from lapsecast.sources.geojson import read_geojson
from lapsecast.sources.large_csv import read_csv_in_splits, scan_csv
from lapsecast.sources.tables import open_table
from tests.support import assert_same_rows, spark_settings, to_sorted_tuples

SCHEMA = "id int, name string, note string"
CSV_FRAGMENTS = [
    '"',
    '""',
    ",",
    "\n",
    "\n\n",
    "\r\n",
    "\\",
    '\\"',
    " ",
    "é😀",
    "a",
    '",\n7,"',
    "#",
    "\uffff",
]


def with_max_partition_bytes(spark, max_bytes):
    return spark_settings(spark, {"spark.sql.files.maxPartitionBytes": max_bytes})


def write_rows(path, rows, header=("id", "name", "note"), line_end="\n"):
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator=line_end).writerows([header, *rows])
    return str(path)


def make_edge_case_rows(num_rows, fragments=CSV_FRAGMENTS):
    rng = random.Random(num_rows)
    values = (
        "".join(rng.choices(fragments, k=rng.randrange(6))) or None
        for _ in range(2 * num_rows)
    )
    return list(zip(range(num_rows), values, values))


@pytest.mark.parametrize(
    "split_bytes, line_end", [(97, "\n"), (333, "\r\n"), (1 << 20, "\n")]
)
def test_csv_rows_and_row_numbers_are_independent_of_split_boundaries(
    spark, tmp_path, split_bytes, line_end
):
    rows = [
        *make_edge_case_rows(150),
        (150, "one value, longer\nthan many splits\n" * 30, "x"),
        (150, None, None),
    ]
    path = write_rows(tmp_path / "rows.csv", rows, line_end=line_end)
    with with_max_partition_bytes(spark, split_bytes):
        actual = read_csv_in_splits(spark, path, SCHEMA, "at").orderBy("at").collect()
    assert list(map(tuple, actual)) == [(*row, i) for i, row in enumerate(rows)]


def test_parallel_csv_read_matches_single_partition_read(spark, tmp_path):
    path = write_rows(
        tmp_path / "rows.csv",
        make_edge_case_rows(
            30_000, [fragment for fragment in CSV_FRAGMENTS if "\r" not in fragment]
        ),
    )
    with with_max_partition_bytes(spark, 50_000):
        split_df = scan_csv(spark, path, SCHEMA)
        unsplit_df = read_csv(spark, path, SCHEMA)
        partition_counts = [
            df.select(spark_partition_id()).distinct().count()
            for df in (split_df, unsplit_df)
        ]
        assert partition_counts[0] >= 8 and partition_counts[1] == 1
        assert_same_rows(split_df, unsplit_df)


def test_multi_file_csv_handles_blank_lines_partition_columns_and_schema_inference(
    spark, tmp_path
):
    header = ("small", "large", "share", "flag", "day", "moment", "text", "nothing")
    for year in (2010, 2011):
        day = f"{year}-01-02"
        rows = [
            (i, i << 31, i / 2, i > 1, day, f"{day} 03:04:05", "y\nn", None)
            for i in range(9)
        ]
        path = Path(
            write_rows(
                tmp_path / "rows.csv" / f"year={year}" / "part.csv", rows, header
            )
        )
        path.write_text(f"\ufeff{path.read_text()}\n\n")
    with with_max_partition_bytes(spark, 200):
        split_df = open_table(spark, str(tmp_path / "rows.csv"))
    unsplit_df = read_csv(spark, str(tmp_path / "rows.csv"), None)
    assert split_df.dtypes == unsplit_df.dtypes
    assert_same_rows(split_df, unsplit_df)


@pytest.mark.parametrize(
    "text, complaint",
    [
        ('id,name,note\n1,"cut\noff', "ends inside a quoted value"),
        (
            'id,name,note\n1,5" nail,a\n2,6" nail,b\n',
            "record 2 of .* has a stray quote",
        ),
        ('id,name,note\n1,"' + "long\n" * 300 + '",b\n', "stray quote, or 1507 bytes"),
        ("id,note,name\n1,a,b\n", "CSV header"),
        ("id,name,note\none,a,b\n", "MALFORMED_RECORD"),
        ("id,name,note\n1,a\n", "MALFORMED_RECORD"),
    ],
)
def test_malformed_csv_raises(spark, tmp_path, monkeypatch, text, complaint):
    monkeypatch.setattr(large_csv, "MAX_RECORD_BYTES", 1000)
    (tmp_path / "rows.csv").write_text(text)
    with pytest.raises(Exception, match=complaint):
        read_csv_in_splits(spark, str(tmp_path / "rows.csv"), SCHEMA).collect()


def feature(number, name):
    ring = [[number, vertex] for vertex in range(number % 7)]
    geometry = {"type": "Polygon", "coordinates": [ring]} if number % 5 else None
    properties = {"name": name, "number": number, "more": {"a": [{}]}}
    return {"geometry": geometry, "properties": properties, "type": "Feature"}


@pytest.mark.parametrize("indent, split_bytes", [(None, 211), (1, 1 << 20)])
def test_geojson_features_are_independent_of_split_boundaries(
    spark, tmp_path, indent, split_bytes
):
    rng = random.Random(0)
    fragments = ["}", "{", "]", "[", '"', "\\", '\\"}', "},{", "é", "\n", "}" * 90]
    features = [
        feature(number, "".join(rng.choices(fragments, k=4))) for number in range(40)
    ]
    members = {
        "name": "a } [ name",
        "crs": {"type": "name", "properties": {"name": "x"}},
        "links": [{"href": "{"}],
    }
    collection = {**members, "features": features, "last": {"b": 1}}
    (tmp_path / "a.json").write_text(json.dumps(collection, indent=indent) + "\n")
    (tmp_path / "empty.json").write_text(
        json.dumps({"type": "FeatureCollection", "features": []})
    )
    with with_max_partition_bytes(spark, split_bytes):
        features_df = read_geojson(spark, str(tmp_path), "name string, number int")
    sorted_rows = features_df.orderBy("position").collect()
    actual = [
        (row.name, row.number, json.loads(row.geometry_json or "null"))
        for row in sorted_rows
    ]
    assert actual == [
        (feat["properties"]["name"], feat["properties"]["number"], feat["geometry"])
        for feat in features
    ]


@pytest.mark.parametrize("missing", [2, 30])
def test_truncated_geojson_raises(spark, tmp_path, missing):
    (tmp_path / "a.json").write_text(
        json.dumps({"features": [feature(1, "a"), feature(2, "b")]})[:-missing] + ","
    )
    with pytest.raises(ValueError, match="is cut off"):
        to_sorted_tuples(read_geojson(spark, str(tmp_path), "name string"))


def test_reads_single_line_geojson_larger_than_heap(tmp_path):
    feature_json = json.dumps({**feature(1, "a"), "padding": "x" * 20_000})
    with (tmp_path / "large.json").open("w") as file:
        file.writelines(
            ['{"features":[', feature_json, *[f",{feature_json}"] * 26_999, "]}"]
        )
    settings = {
        "spark.driver.memory": "512m",
        "spark.checkpoint.dir": str(tmp_path / "shared"),
        "spark.sql.shuffle.partitions": 16,
        "spark.sql.parquet.columnarReaderBatchSize": 256,
    }
    script = f"""
from lapsecast.session import build_session
from lapsecast.sources.geojson import read_geojson
features = read_geojson(build_session("local[2]", {settings}), "{tmp_path}/large.json", "number int")
print(features.groupBy().sum("number").first()[0])"""
    result = subprocess.run(
        [sys.executable, "-c", script],
        capture_output=True,
        text=True,
        cwd=Path(__file__).parents[1],
    )
    assert (tmp_path / "large.json").stat().st_size > 512 << 20
    assert result.stdout.split()[-1:] == ["27000"], result.stderr[-2000:]
