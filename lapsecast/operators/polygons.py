"""Point-in-polygon as an equi-join on grid cells, using only Spark SQL expressions.

Each polygon is indexed at the grid level whose cells are about its own size, so it covers at most nine cells
regardless of its extent. A point probes one cell at each level in use, and is tested only
against the polygon edges that span its latitude. Geometry is planar, in degrees.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_max,
    array_min,
    array_remove,
    array_size,
    ceil,
    col,
    collect_set,
    explode,
    explode_outer,
    flatten,
    floor,
    greatest,
    least,
    lit,
    log,
    sequence,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
)

from lapsecast.functions import ColumnOrName, as_column
from lapsecast.functions.arrays import evaluate_once
from lapsecast.operators.joins import salted_lookup_join
from lapsecast.sources.workspace import materialize

BBOX_COLUMNS = ("min_lon", "max_lon", "min_lat", "max_lat")
CELL_KEY = ["_level", "_cell_x", "_cell_y"]

_GRID_RATIO = 4.0
_FINEST_LEVEL = -12


def bounding_box(points: Column) -> dict[str, Column]:
    """Return the bounding box of an array of [longitude, latitude] points."""
    longitudes = transform(points, lambda point: point[0])
    latitudes = transform(points, lambda point: point[1])
    bounds = (
        array_min(longitudes),
        array_max(longitudes),
        array_min(latitudes),
        array_max(latitudes),
    )
    return dict(zip(BBOX_COLUMNS, bounds))


def grid_level() -> Column:
    """Return the grid level whose cells are about as large as the row's bounding box."""
    extent = greatest(col("max_lon") - col("min_lon"), col("max_lat") - col("min_lat"))
    return greatest(ceil(log(_GRID_RATIO, extent / 2)), lit(_FINEST_LEVEL))


def explode_grid_cells(boxes: DataFrame) -> DataFrame:
    """Explode each bounding box to one row per cell (:data:`CELL_KEY`) that it intersects at its ``_level``."""
    boxes = boxes.withColumn(
        "_cell_x", explode(sequence(_cell_index("min_lon"), _cell_index("max_lon")))
    )
    return boxes.withColumn(
        "_cell_y", explode(sequence(_cell_index("min_lat"), _cell_index("max_lat")))
    )


class PolygonIndex:
    """A spatial index for point-in-polygon lookups, backed by a materialized table of any size.

    ``shapes`` has ``rings`` as produced by ``parse_polygons``. Points in holes are outside, null geometry
    contains nothing, and a point on a boundary may fall on either side.
    """

    def __init__(self, shapes: DataFrame):
        self._labels = [column for column in shapes.columns if column != "rings"]
        self._cells = materialize(_build_polygon_cells(shapes))

    def containing(self, points: DataFrame) -> DataFrame:
        """Join each point (``latitude``, ``longitude``) to the attribute columns of the shapes that contain it."""
        levels = self._cells.agg(collect_set("_level")).scalar()
        probes = points.withColumn("_level", explode(levels))
        probes = probes.withColumns(
            {"_cell_x": _cell_index("longitude"), "_cell_y": _cell_index("latitude")}
        )
        west, east, south, north = map(col, BBOX_COLUMNS)
        in_bbox = col("longitude").between(west, east) & col("latitude").between(
            south, north
        )
        in_polygon = when(in_bbox, _is_inside(col("_strips")[_strip_index("latitude")]))
        candidates = salted_lookup_join(
            probes, self._cells, CELL_KEY, ["latitude", "longitude"], "inner"
        )
        return candidates.where(in_polygon).select(*points.columns, *self._labels)


def _build_polygon_cells(shapes: DataFrame) -> DataFrame:
    """Build one row per polygon and covered cell, with the polygon's edges bucketed into horizontal strips."""

    def with_strip_range(edge: Column) -> Column:
        return struct(
            edge.alias("edge"),
            _strip_index(edge.y1).alias("south"),
            _strip_index(edge.y2).alias("north"),
        )

    def edges_in_strip(strip: Column) -> Column:
        return F.filter(
            "_edges", lambda entry: strip.between(entry.south, entry.north)
        ).edge

    return explode_grid_cells(
        shapes.withColumn("rings", explode_outer("rings"))
        .withColumns(
            {
                **bounding_box(col("rings")[0]),
                "_edges": flatten(transform("rings", _ring_edges)),
            }
        )
        .withColumn("_strip_count", ceil(sqrt(array_size("_edges"))))
        .withColumn("_edges", evaluate_once(transform("_edges", with_strip_range)))
        .withColumn(
            "_strips",
            transform(sequence(lit(0), col("_strip_count") - 1), edges_in_strip),
        )
        .withColumn("_level", grid_level())
        .drop("rings", "_edges")
    )


def _ring_edges(ring: Column, ring_number: Column) -> Column:
    """Return the edges of a ring, each oriented northwards from (x1, y1) to (x2, y2)."""

    def edge_struct(south: Column, north: Column) -> Column:
        endpoints = (
            south[0].alias("x1"),
            south[1].alias("y1"),
            north[0].alias("x2"),
            north[1].alias("y2"),
        )
        return struct(*endpoints, ring_number.alias("ring"))

    def build_edge(point: Column, index: Column) -> Column:
        next_point = ring[(index + 1) % array_size(ring)]
        return when(
            point[1] <= next_point[1], edge_struct(point, next_point)
        ).otherwise(edge_struct(next_point, point))

    return transform(ring, build_edge)


def _cell_index(coordinate_column: str) -> Column:
    return floor(col(coordinate_column) / F.pow(_GRID_RATIO, "_level"))


def _strip_index(latitude: ColumnOrName) -> Column:
    height_fraction = try_divide(
        as_column(latitude) - col("min_lat"), col("max_lat") - col("min_lat")
    )
    return least(floor(height_fraction * col("_strip_count")), col("_strip_count") - 1)


def _is_inside(edges: Column) -> Column:
    """Cast a ray eastwards: the point is inside if only the exterior ring is crossed an odd number of times."""
    x, y = col("longitude"), col("latitude")

    def intersects_ray(edge: Column) -> Column:
        is_west_of_edge = (x - edge.x1) * (edge.y2 - edge.y1) < (y - edge.y1) * (
            edge.x2 - edge.x1
        )
        return (edge.y1 <= y) & (y < edge.y2) & is_west_of_edge

    def toggle_ring_parity(rings: Column, edge: Column) -> Column:
        has_odd_crossings = array_contains(rings, edge.ring)
        return when(has_odd_crossings, array_remove(rings, edge.ring)).otherwise(
            array_append(rings, edge.ring)
        )

    enclosing_rings = aggregate(
        F.filter(edges, intersects_ray), array().cast("array<int>"), toggle_ring_parity
    )
    return enclosing_rings == array(lit(0))
