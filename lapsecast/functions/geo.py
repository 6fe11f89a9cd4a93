"""Coordinates, great-circle distances and GeoJSON geometry."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    atan2,
    coalesce,
    col,
    concat,
    cos,
    forall,
    from_json,
    get,
    json_array_length,
    lit,
    radians,
    sin,
    sqrt,
    when,
)

from lapsecast.functions import ColumnOrName, as_column
from lapsecast.functions.numbers import is_finite

EARTH_RADIUS_KM = 6371.0
COORDINATE_COLUMNS = ("latitude", "longitude")

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_RINGS_SCHEMA = "array<array<array<double>>>"


def has_valid_coordinates() -> Column:
    """Check that ``latitude`` and ``longitude`` are within their valid ranges. Never returns null."""
    in_range = col("latitude").between(-90, 90) & col("longitude").between(-180, 180)
    return coalesce(in_range, lit(False))


def haversine_km(
    lat_a: ColumnOrName, lon_a: ColumnOrName, lat_b: ColumnOrName, lon_b: ColumnOrName
) -> Column:
    """Compute the great-circle distance between two points given in degrees."""
    lat_a, lon_a, lat_b, lon_b = map(radians, (lat_a, lon_a, lat_b, lon_b))
    haversine = (
        sin((lat_b - lat_a) / 2) ** 2
        + cos(lat_a) * cos(lat_b) * sin((lon_b - lon_a) / 2) ** 2
    )
    return 2 * EARTH_RADIUS_KM * atan2(sqrt(haversine), sqrt(F.abs(1 - haversine)))


def cartesian_position_km() -> list[Column]:
    """Convert coordinates to Earth-centered x, y and z, avoiding special cases at the poles and the antimeridian."""
    latitude, longitude = map(radians, COORDINATE_COLUMNS)
    axis_distance = EARTH_RADIUS_KM * cos(latitude)
    return [
        axis_distance * cos(longitude),
        axis_distance * sin(longitude),
        EARTH_RADIUS_KM * sin(latitude),
    ]


def chord_km(distance_km: float) -> float:
    """Convert a great-circle distance to the straight-line (chord) distance between the same points."""
    return (
        2 * EARTH_RADIUS_KM * math.sin(min(distance_km / EARTH_RADIUS_KM, math.pi) / 2)
    )


def parse_polygons(geometry_json: ColumnOrName) -> Column:
    """Parse a GeoJSON Polygon or MultiPolygon into nested arrays of polygons, rings and [longitude, latitude] points.

    Returns null for other geometry types, malformed JSON, empty arrays or points without two finite coordinates.
    """
    text = as_column(geometry_json)

    def parse_field(name: str, data_type: str) -> Column:
        return from_json(text, f"{name} {data_type}", _STRICT_JSON_OPTIONS)[name]

    def non_empty_array_of(is_valid):
        return lambda items: (array_size(items) > 0) & forall(items, is_valid)

    def is_valid_point(point: Column) -> Column:
        return is_finite(get(point, 0)) & is_finite(get(point, 1))

    # from_json ignores trailing content after the first value, so validate the whole string separately.
    is_single_value = json_array_length(concat(lit("["), text, lit("]"))) == 1
    geom_type = parse_field("type", "string")
    polygons = when(
        geom_type == "Polygon", array(parse_field("coordinates", _RINGS_SCHEMA))
    ).when(
        geom_type == "MultiPolygon",
        parse_field("coordinates", f"array<{_RINGS_SCHEMA}>"),
    )
    is_well_formed = non_empty_array_of(
        non_empty_array_of(non_empty_array_of(is_valid_point))
    )
    return when(is_single_value, get(F.filter(array(polygons), is_well_formed), 0))
