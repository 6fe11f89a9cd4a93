from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit

from lapsecast.functions.census import census_number, geoid_from_index
from lapsecast.functions.dates import parse_date, parse_date_strictly
from lapsecast.functions.geo import haversine_km, parse_polygons
from lapsecast.functions.numbers import to_basis_points, finite, top_k_row_count
from lapsecast.functions.text import (
    code_text,
    folder_name,
    keyword_flags,
    plain_name,
    squeeze_spaces,
)
from lapsecast.operators.demographics import period_of, parse_year_range
from tests.support import make_df

TRIANGLE = "[[[0,0],[2,0],[0,1.5],[0,0]]]"
PARSED_TRIANGLE = [[[0, 0], [2, 0], [0, 1.5], [0, 0]]]


def check(spark, column_fn, cases, data_type="string"):
    rows = (
        make_df(spark, f"at int, x {data_type}", enumerate(cases))
        .select("at", column_fn(col("x")))
        .collect()
    )
    assert dict(zip(cases, (value for _, value in sorted(rows)))) == cases


def test_parse_date_accepts_supported_formats(spark):
    expected_date = date(2002, 5, 8)
    cases = {
        "5/8/02": expected_date,
        "05/08/2002": expected_date,
        "2/29/00": date(2000, 2, 29),
        "12/31/99": date(2099, 12, 31),
    }
    check(
        spark,
        parse_date,
        {**cases, "1/1/1900": date(1900, 1, 1), "1/1/19": date(2019, 1, 1)},
    )


def test_parse_date_returns_null_for_invalid_input(spark):
    invalid_dates = [
        None,
        "",
        "7/4",
        "2014-06-03",
        "2/29/1900",
        "13/1/10",
        "0/1/10",
        "1/1/1899",
        "1/1/2100",
        "1/1/201",
    ]
    check(
        spark,
        parse_date,
        dict.fromkeys(
            [*invalid_dates, " 1/1/10", "1/1/10\n", "001/1/10", "١/١/١٠", "+1/1/10"]
        ),
    )


def test_strict_date_parsing_raises_only_on_malformed_input(spark):
    check(spark, parse_date_strictly, {None: None, "1/2/2003": date(2003, 1, 2)})
    with pytest.raises(Exception, match="not a month/day/year date: pending"):
        check(spark, parse_date_strictly, {"pending": None})


def test_code_text_strips_one_float_suffix(spark):
    check(
        spark,
        code_text,
        {
            "00501.0": "00501",
            "1.05": "1.05",
            "1.0.0": "1.0",
            ".0": "",
            "100": "100",
            None: None,
        },
    )
    check(spark, code_text, {20040.0: "20040"}, "double")


def test_names_are_normalized(spark):
    check(spark, squeeze_spaces, {" a\t\x0b b\n": "a b", "a\xa0b": "a\xa0b", " ": ""})
    check(
        spark,
        plain_name,
        {"O'Hara & Söhne, INC.": "ohara söhne inc", "—": "—", "...": ""},
    )
    check(
        spark,
        folder_name,
        {"grid-1.5": "grid-1.5", "a/b=é": "a_b__", "": "_", "x" * 500: "x" * 120},
    )


def test_keyword_flags_match_substrings(spark):
    def build_flags(text_col):
        return array(*keyword_flags(text_col, ["tax", "home repair"]).values())

    check(
        spark,
        build_flags,
        {
            "TAXI": [True, False],
            "Home Repair": [False, True],
            "home  repair": [False, False],
        },
    )


def test_census_sentinels_and_malformed_numbers_parse_to_null(spark):
    null_cases = dict.fromkeys(
        [
            "-666666666",
            "-666666666.0",
            "*",
            "-",
            "(X)",
            "",
            "1e3",
            "1.",
            ".5",
            " 1",
            "1\n",
            None,
        ]
    )
    check(spark, census_number, {**null_cases, "007": 7.0, "12.50": 12.5})


def test_geoid_requires_state_county_and_tract_codes(spark):
    full_index = "Tract 1: level 140, state:03> county:001> tract:010100"
    truncated_index = "Tract 1: level 140, state:03> county:001"
    check(spark, geoid_from_index, {full_index: "03001010100", truncated_index: None})


def test_overlapping_years_map_to_earlier_period(spark):
    assert parse_year_range("1998-02") == range(1998, 2003)
    check(
        spark,
        period_of,
        {2001: None, 2004: "2002-04", 2014: "2010-14", 2015: "2013-17", 2018: None},
        "int",
    )


def test_non_finite_numbers_become_null(spark):
    null_cases = dict.fromkeys([float("nan"), float("inf"), float("-inf"), None])
    check(spark, finite, {**null_cases, -1.5: -1.5}, "double")


def test_top_k_row_count_is_exact(spark):
    cases = {10_000: 29, 344: 0, 10**14: 29 * 10**10}
    check(
        spark,
        lambda row_count: top_k_row_count(row_count, to_basis_points(0.29)),
        cases,
        "bigint",
    )
    with pytest.raises(ValueError):
        to_basis_points(101)


def test_great_circle_distance(spark):
    def distance_from_origin(longitude):
        return F.round(haversine_km(lit(0), lit(0), lit(0), longitude), 3)

    check(
        spark, distance_from_origin, {0.0: 0, 1.0: 111.195, 180.0: 20015.087}, "double"
    )


def test_parses_polygon_and_multipolygon(spark):
    polygon = f'{{ "coordinates" : {TRIANGLE},\n "type" : "Polygon" }}'
    multipolygon = f'{{"type":"MultiPolygon","coordinates":[{TRIANGLE},{TRIANGLE}]}}'
    check(
        spark,
        parse_polygons,
        {polygon: [PARSED_TRIANGLE], multipolygon: [PARSED_TRIANGLE] * 2},
    )


def test_malformed_geometry_parses_to_null(spark):
    # Synthetic geometries, deliberately malformed.
    coordinates = ["[]", "[[]]", "null", "[[0,1]]", f"[{TRIANGLE}]"]
    coordinates += ["[[[0]]]", '[[[0,"a"]]]', "[[[0,null]]]", "[[[0,NaN]]]"]
    invalid_geojson = [
        f'{{"type":"Polygon","coordinates":{value}}}' for value in coordinates
    ]
    geometry_types = ("MultiLineString", "MultiPolygon", "polygon")
    invalid_geojson += [
        f'{{"type":"{geometry_type}","coordinates":{TRIANGLE}}}'
        for geometry_type in geometry_types
    ]
    invalid_geojson += [
        "",
        "null",
        "[]",
        '{"type":"Polygon"',
        f'{{"type":"Polygon","coordinates":{TRIANGLE}}} x',
    ]
    check(spark, parse_polygons, dict.fromkeys(invalid_geojson))
