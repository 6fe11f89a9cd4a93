import json
import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from lapsecast.operators.components import connected_components
from lapsecast.operators.proximity import cluster_within_radius, sum_within_radius
from lapsecast.operators.tiles import TilingConfig
from lapsecast.operators.tracts import TractLocator
from tests.support import make_arrow_table, make_df, to_sorted_tuples

DEGREES_PER_KM = 360 / (2 * math.pi * 6371)
POINT_SCHEMA = "id int, year int, latitude double, longitude double"


def make_square(west, south, side):
    return [
        [west, south],
        [west + side, south],
        [west + side, south + side],
        [west, south + side],
        [west, south],
    ]


def geojson(geometry_type, rings):
    return json.dumps({"type": geometry_type, "coordinates": rings})


def locate_points(spark, geometries, points):
    common_fields = {"vintage": 2010, "state_fips": "", "county_fips": ""}
    shapes = [
        {
            **common_fields,
            "feature_id": i,
            "tract_code": tract_code,
            "geometry_json": geojson(geometry_type, rings),
        }
        for i, (tract_code, geometry_type, rings) in enumerate(geometries)
    ]
    locator = TractLocator(
        spark.createDataFrame(make_arrow_table("tract_shapes", shapes)), [2010]
    )
    points_df = make_df(
        spark,
        "at int, longitude double, latitude double",
        [(i, *point) for i, point in enumerate(points)],
    )
    return [
        geoid
        for _, geoid in to_sorted_tuples(
            locator.place(points_df, ["at"]).select("at", "geoid_2010")
        )
    ]


def test_point_in_polygon_handles_holes_multipolygons_concavity_and_overlaps(spark):
    geometries = [
        (
            "holed",
            "Polygon",
            [make_square(0, 0, 10), make_square(2, 2, 3), make_square(4, 4, 3)],
        ),
        (
            "island",
            "MultiPolygon",
            [[make_square(2.5, 2.5, 1e-5)], [make_square(-170, -80, 60)]],
        ),
        (
            "notched",
            "Polygon",
            [[[20, 0], [30, 0], [30, 10], [25, 2], [20, 10], [20, 0]]],
        ),
        ("above", "Polygon", [make_square(8, 8, 4)]),
        ("flat", "Polygon", [[[40, 0], [50, 0], [40, 0]]]),
    ]
    cases = {
        (1, 2): "holed",
        (3, 3): None,
        (4.5, 4.5): None,
        (2.500005, 2.500005): "island",
        (-120, -30): "island",
        (25, 5): None,
        (21, 2): "notched",
        (29, 5): "notched",
        (9, 9): "above",
        (45, 0): None,
        (None, 1): None,
        (1, float("nan")): None,
    }
    assert locate_points(spark, geometries, cases) == list(cases.values())


def test_point_in_polygon_handles_thousands_of_vertices(spark):
    def get_radius(angle):
        return 1 + 0.5 * math.sin(7 * angle)

    def polar_to_cartesian(angle, distance):
        return distance * math.cos(angle), distance * math.sin(angle)

    ring = [
        polar_to_cartesian(angle, get_radius(angle))
        for angle in np.linspace(0, 2 * math.pi, 3000, endpoint=False)
    ]
    points = [
        polar_to_cartesian(angle, get_radius(angle) * factor)
        for angle in range(100)
        for factor in (0.99, 1.01)
    ]
    assert (
        locate_points(spark, [("star", "Polygon", [[*ring, ring[0]]])], points)
        == ["star", None] * 100
    )


def make_scattered_points():
    """Return valid points (citywide, co-located, across the antimeridian, near a pole) and points with invalid coordinates."""
    rng = random.Random(3)
    coords = [
        (
            43 + rng.uniform(0, 6 * DEGREES_PER_KM),
            -104 + rng.uniform(0, 8 * DEGREES_PER_KM),
        )
        for _ in range(700)
    ]
    coords += [
        (
            43.01 + rng.uniform(0, 0.05 * DEGREES_PER_KM),
            -103.99 + rng.uniform(0, 0.05 * DEGREES_PER_KM),
        )
        for _ in range(900)
    ]
    coords += [(43.02, -103.97)] * 500
    coords += [
        (
            rng.uniform(0, DEGREES_PER_KM),
            rng.choice([1, -1]) * (180 - rng.uniform(0, DEGREES_PER_KM)),
        )
        for _ in range(100)
    ]
    coords += [
        (90 - rng.uniform(0, DEGREES_PER_KM), rng.uniform(-180, 180))
        for _ in range(100)
    ]
    valid_points = [
        (i, rng.choice([2010, 2010, 2011]), *coord) for i, coord in enumerate(coords)
    ]
    return valid_points, [
        (-1, 2010, None, 1.0),
        (-2, 2010, float("nan"), 1.0),
        (-3, 2010, -104.0, 43.0),
    ]


def brute_force_within_radius(points, radius_km):
    """Return a boolean adjacency matrix of same-year points within ``radius_km`` by haversine distance."""
    _, years, latitudes, longitudes = np.array(points).T
    lat_rad = np.radians(latitudes)
    lon_rad = np.radians(longitudes)
    lon_term = (
        np.cos(lat_rad)
        * np.cos(lat_rad[:, None])
        * np.sin((lon_rad - lon_rad[:, None]) / 2) ** 2
    )
    distances = (
        2
        * 6371
        * np.arcsin(np.sqrt(np.sin((lat_rad - lat_rad[:, None]) / 2) ** 2 + lon_term))
    )
    return (distances <= radius_km) & (years == years[:, None])


@pytest.mark.parametrize(
    "tiling",
    [TilingConfig(), TilingConfig(tile_km=1, chunk_rows=150)],
    ids=["whole tiles", "small chunks"],
)
def test_radius_sums_equal_brute_force(spark, tiling):
    valid_points, invalid_points = make_scattered_points()
    points_df = make_df(spark, POINT_SCHEMA, valid_points + invalid_points)
    sums_df = sum_within_radius(
        points_df, points_df, 1.0, {"n": lit(1), "ids": col("id")}, ["year"], tiling
    )
    expected = [(point_id, year, 0, 0) for point_id, year, *_ in invalid_points]
    for point, neighbor_mask in zip(
        valid_points, brute_force_within_radius(valid_points, 1)
    ):
        expected.append(
            (*point[:2], neighbor_mask.sum(), np.flatnonzero(neighbor_mask).sum())
        )
    assert to_sorted_tuples(sums_df) == sorted(expected)


def test_dense_tile_comparison_bounds_chunk_size_and_prunes_pairs(spark):
    rng = random.Random(4)
    centers = [
        (43 + i * 2 * DEGREES_PER_KM, -104.0) for i in range(3) for _ in range(1000)
    ]
    points = [
        (i, 1, *(degrees + rng.uniform(0, 0.1 * DEGREES_PER_KM) for degrees in center))
        for i, center in enumerate(centers)
    ]
    points_df = make_df(spark, POINT_SCHEMA, points)

    def get_chunk_sizes(queries, sources):
        return pa.table({"queries": [len(queries)], "sources": [len(sources)]})

    chunk_sizes, dense_tiles = TilingConfig(chunk_rows=90).compare(
        points_df, points_df, [], 1.0, get_chunk_sizes, "queries bigint, sources bigint"
    )
    chunk_sizes = to_sorted_tuples(chunk_sizes)
    assert dense_tiles.covered.count() > 200 and max(map(max, chunk_sizes)) <= 90
    assert (
        sum(num_queries * num_sources for num_queries, num_sources in chunk_sizes)
        < len(points) ** 2 / 4
    )


def test_radius_boundary_is_exact(spark):
    latitudes = [
        40.0,
        40 + 0.99999999 * DEGREES_PER_KM,
        40 - 1.00000001 * DEGREES_PER_KM,
    ]
    points_df = make_df(
        spark,
        POINT_SCHEMA,
        [(i, 1, latitude, 5.0) for i, latitude in enumerate(latitudes)],
    )
    assert to_sorted_tuples(
        sum_within_radius(points_df, points_df, 1.0, {"n": lit(1)})
    ) == [(0, 1, 2), (1, 1, 2), (2, 1, 1)]


@pytest.mark.parametrize(
    "tiling",
    [TilingConfig(), TilingConfig(tile_km=0.5, chunk_rows=90)],
    ids=["whole tiles", "small chunks"],
)
def test_clusters_equal_brute_force(spark, tiling):
    valid_points, invalid_points = make_scattered_points()
    valid_points += [
        (len(valid_points) + step, 2012, 10 + step * 0.19 * DEGREES_PER_KM, 20.0)
        for step in range(150)
    ]
    adjacency, labels = brute_force_within_radius(valid_points, 0.2), np.arange(
        len(valid_points)
    )
    while not np.array_equal(
        labels,
        next_labels := np.where(adjacency, labels, len(valid_points)).min(axis=1),
    ):
        labels = next_labels
    clusters_df = cluster_within_radius(
        make_df(spark, POINT_SCHEMA, valid_points + invalid_points),
        ["id"],
        0.2,
        ["year"],
        tiling,
    )
    expected = [
        (point_id, root, (labels == root).sum()) for point_id, root in enumerate(labels)
    ]
    assert (
        to_sorted_tuples(
            clusters_df.select("id", col("cluster.id").alias("root"), "cluster_size")
        )
        == expected
    )


def test_connected_components_of_long_path_and_star_graphs(spark):
    path_nodes = random.Random(5).sample(range(200), 200)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((999, leaf) for leaf in range(500, 600)),
        (700, 700),
        (801, 800),
        (800, 801),
    ]
    expected = {
        **dict.fromkeys(range(1, 200), 0),
        **dict.fromkeys([*range(501, 600), 999], 500),
        801: 800,
    }
    assert to_sorted_tuples(
        connected_components(make_df(spark, "a int, b int", edges))
    ) == sorted(expected.items())
