import json
from itertools import pairwise

import numpy as np
import pandas as pd
import pytest

from lapsecast.models import training
from lapsecast.operators.overlaps import compute_intersection_areas
from lapsecast.operators.survival import kaplan_meier
from lapsecast.plans import importance, trends
from lapsecast.plans.census import load_demographics
from lapsecast.sources.schemas import LABEL, SAVED_FEATURE_COLUMNS
from tests.support import (
    assert_same_rows,
    make_df,
    sample_dir,
    to_sorted_tuples,
    write_tables,
)

SHAPES_SCHEMA = "shape_id int, rings array<array<array<array<double>>>>"


def make_box_ring(west, south, east, north):
    return [[west, south], [east, south], [east, north], [west, north], [west, south]]


def compute_ring_area(ring):
    return (
        abs(sum(a[0] * b[1] - a[1] * b[0] for a, b in pairwise([*ring, *ring[:1]]))) / 2
    )


def clip_ring(ring, convex_ring):
    """Clip a ring to a counterclockwise convex ring (Sutherland and Hodgman, 1974)."""
    for start, end in pairwise([*convex_ring, convex_ring[0]]):
        sides = [
            (end - start) @ [point[1] - start[1], start[0] - point[0]] for point in ring
        ]
        clipped_ring = []
        for (a, side_a), (b, side_b) in pairwise(
            [*zip(ring, sides), *zip(ring[:1], sides)]
        ):
            clipped_ring += [a] * (side_a >= 0).item()
            clipped_ring += (
                [a + (b - a) * side_a / (side_a - side_b)]
                if side_a * side_b < 0
                else []
            )
        ring = clipped_ring
    return ring


def test_intersection_areas_match_clipped_polygon_areas(spark):
    rng = np.random.default_rng(0)

    def make_random_ring(radii):
        angles = (
            (np.arange(len(radii)) + rng.random(len(radii)) / 2)
            * 2
            * np.pi
            / len(radii)
        )
        return list(
            rng.random(2)
            + radii[:, None] * np.column_stack([np.cos(angles), np.sin(angles)])
        )

    sizes = [0.02, 0.1, 0.2, 0.3, 1.5] * 3
    star_rings = [
        make_random_ring(size * rng.uniform(0.3, 1, rng.integers(4, 200)))
        for size in sizes
    ]
    convex_rings = [
        make_random_ring(np.full(rng.integers(3, 40), size)) for size in sizes
    ]

    def make_shapes_df(rings):
        lon_lat_rings = (
            (np.array(ring[:: 1 if i % 2 else -1]) + [-87, 41]).tolist()
            for i, ring in enumerate(rings)
        )
        return make_df(
            spark,
            SHAPES_SCHEMA,
            [*((i, [[ring]]) for i, ring in enumerate(lon_lat_rings)), (99, None)],
        )

    actual = np.zeros((len(star_rings), len(convex_rings)))
    for row in compute_intersection_areas(
        make_shapes_df(star_rings), make_shapes_df(convex_rings)
    ).collect():
        actual[row.source, row.target] += row.area
        assert row.source_area == pytest.approx(
            compute_ring_area(star_rings[row.source])
        )
    expected = [
        [
            compute_ring_area(clip_ring(star_ring, convex_ring))
            for convex_ring in convex_rings
        ]
        for star_ring in star_rings
    ]
    assert np.count_nonzero(expected) > 60 and np.allclose(
        actual, expected, rtol=1e-9, atol=1e-12
    )


def test_population_is_apportioned_to_new_tracts_by_area(spark, tmp_path):
    def make_tract_row(feature_id, vintage, tract_code, *polygons, square_miles=None):
        geometry = json.dumps({"type": "MultiPolygon", "coordinates": polygons})
        keys = dict(
            feature_id=feature_id,
            vintage=vintage,
            state_fips="01",
            county_fips="001",
            tract_code=tract_code,
        )
        return {
            **keys,
            "geometry_json": geometry,
            "land_area": square_miles and round(square_miles * 2589988.110336),
        }

    def make_census_row(tract_code, **fields):
        return {"geo_index": f"state:01> county:001> tract:{tract_code}", **fields}

    shapes = [
        # The outer ring has area 8: 1 is a hole in the first new tract and 1 is water. A detached polygon adds 1 to the second.
        make_tract_row(
            1,
            2000,
            "1",
            [make_box_ring(0, 0, 4, 2), make_box_ring(0.5, 0.5, 1.5, 1.5)],
            [make_box_ring(2, 3, 3, 4)],
        ),
        make_tract_row(2, 2000, "1", [make_box_ring(0, 0, 1, 1)]),
        make_tract_row(3, 2000, "2", [make_box_ring(50, 50, 51, 51)]),
        make_tract_row(4, 2010, "2", [make_box_ring(0, 0, 2, 2)], square_miles=2),
        make_tract_row(5, 2010, "1", [make_box_ring(2, 0, 3.5, 5)], square_miles=0),
        make_tract_row(6, 2010, "990000", [make_box_ring(3.5, 0, 4, 2)]),
        make_tract_row(7, 2010, "3", [make_box_ring(-1, 0, 1e-7, 2)]),
        make_tract_row(8, 2010, "4"),
    ]
    census_rows = [
        make_census_row("1", p008001="700"),
        make_census_row("2", p008001="50"),
    ]
    survey_rows = [
        make_census_row("2", year_range="2010-14", b01001_001e="90"),
        make_census_row("1", year_range="2005-09", b01001_001e="-"),
    ]
    data_dir = write_tables(
        tmp_path,
        tract_shapes=shapes,
        census_2000=census_rows,
        survey_detail=survey_rows,
    )
    rows = to_sorted_tuples(trends.tract_density_over_time(spark, data_dir))
    assert len(rows) == 16
    assert [row for row in rows if row[2] is not None] == [
        ("010011", "2002-04", pytest.approx(400), 0, None),
        ("010012", "2002-04", pytest.approx(300), pytest.approx(2), pytest.approx(150)),
        ("010012", "2010-14", 90, pytest.approx(2), pytest.approx(45)),
    ]


def test_total_population_is_preserved_across_vintages(spark, empty_dir):
    data_dir = sample_dir("sf0.01")
    period_filter = "year_range = '2002-04'"
    apportioned_total_df = (
        trends.tract_density_over_time(spark, data_dir)
        .where(period_filter)
        .groupBy()
        .sum("population")
    )
    census_total_df = (
        load_demographics(spark, data_dir)
        .where(period_filter)
        .groupBy()
        .sum("total_pop")
    )
    assert apportioned_total_df.first()[0] == pytest.approx(census_total_df.first()[0])
    assert trends.tract_density_over_time(spark, empty_dir).collect() == []


def test_kaplan_meier_matches_hand_computed_curve(spark):
    observations = [
        ("a", 1, True),
        ("a", 1, False),
        ("a", 2, False),
        ("a", 3, True),
        ("a", 5, True),
        ("b", 4, False),
    ]
    curve_df = kaplan_meier(
        make_df(spark, "kind string, age int, gone boolean", observations),
        ["kind"],
        "age",
        "gone",
    )
    expected = [
        ("a", 1, 5, 1, 1, 0.8),
        ("a", 2, 3, 0, 1, 0.8),
        ("a", 3, 2, 1, 0, 0.4),
        ("a", 5, 1, 1, 0, 0),
    ]
    expected.append(("b", 4, 1, 0, 1, 1))
    assert to_sorted_tuples(curve_df) == [
        (*row[:-1], pytest.approx(row[-1], abs=0, rel=1e-12)) for row in expected
    ]


def test_importance_report_explains_saved_models_without_refitting(
    spark, tmp_path, monkeypatch
):
    report = importance.feature_importance_report(
        spark, sample_dir("sf0.001"), str(tmp_path)
    )
    monkeypatch.setattr(
        training, "_fit_one", lambda *_: pytest.fail("a stored model was fitted again")
    )
    assert_same_rows(
        importance.explain_run(spark, f"{tmp_path}/explained-LATEST"), report
    )

    features_pdf = pd.read_parquet(
        f"{sample_dir('sf0.001')}/saved_features.parquet"
    ).dropna()
    report = report.toArrow().to_pandas()
    assert len(report) == 6 * 4 * 9
    for (split_index, model_name), model_report in report.sort_values(
        "feature_rank"
    ).groupby(["split_index", "model_name"]):
        assert (
            model_report.importance.sum() == pytest.approx(1)
            and model_report.importance.is_monotonic_decreasing
        )
        if model_name != "logistic-C1":
            assert model_report.weight.isna().all() and 0 < np.count_nonzero(
                model_report.importance
            ) < 2 ** int(model_name[-1])
            continue
        train_pdf = features_pdf[features_pdf.panel_year <= 2007 + split_index]
        values = train_pdf[model_report.column_name].to_numpy()
        standardized = (values - values.mean(0)) / values.std(0)
        design_matrix = np.column_stack([standardized, np.ones(len(train_pdf))])
        weights = np.zeros(10)
        penalty = np.diag([1.0] * len(SAVED_FEATURE_COLUMNS) + [0.0])
        for _ in range(30):
            probabilities = 1 / (1 + np.exp(-design_matrix @ weights))
            gradient = (
                design_matrix.T @ (probabilities - train_pdf[LABEL].to_numpy())
                + penalty @ weights
            )
            weights -= np.linalg.solve(
                design_matrix.T * (probabilities * (1 - probabilities)) @ design_matrix
                + penalty,
                gradient,
            )
        assert np.allclose(model_report.weight, weights[:-1], atol=1e-3)
