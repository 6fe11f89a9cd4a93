"""Intersection areas between two polygon layers, computed with equi-joins on edges instead of polygon clipping.

A shape is the sum of the trapezoids below its upper edges, minus those below its lower edges. Expanding the product
for two shapes gives their intersection area as -1/2 times the sum, over all edge pairs, of the area between the two
edges times both signs. Only edges that overlap in longitude contribute, so edges are joined on narrow vertical
strips. This is exact for concave shapes, holes and multipolygons. Geometry is planar, in degrees.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    array_size,
    ceil,
    col,
    collect_set,
    explode,
    flatten,
    floor,
    greatest,
    least,
    lit,
    sequence,
    signum,
    size,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from lapsecast.operators.joins import salted_lookup_join
from lapsecast.operators.polygons import (
    CELL_KEY,
    bounding_box,
    grid_level,
    explode_grid_cells,
)
from lapsecast.sources.workspace import materialize

_EDGES_PER_STRIP = 8


def compute_intersection_areas(sources: DataFrame, targets: DataFrame) -> DataFrame:
    """Return ``source``, ``target``, intersection ``area`` and ``source_area`` for pairs whose bounding boxes overlap.

    Both DataFrames have a unique ``shape_id`` and ``rings`` as produced by ``parse_polygons``. Rings may have either
    winding order, and null geometry overlaps nothing. Shapes that only touch get an area of 0, up to rounding.
    """
    sources = materialize(_with_edges(sources))
    targets = materialize(_with_edges(targets))
    pairs = materialize(_join_overlapping_boxes(sources, targets))
    source_edges = _clip_edges_to_strips(sources, pairs, "source")
    target_edges = _clip_edges_to_strips(targets, pairs, "target")
    src = col("source_edge")
    tgt = col("target_edge")
    west = greatest(src.west, tgt.west)
    east = least(src.east, tgt.east)
    dy = [
        src.y + src.slope * (x - src.x) - tgt.y - tgt.slope * (x - tgt.x)
        for x in (west, east)
    ]
    abs_dy_sum = F.abs(dy[0]) + F.abs(dy[1])
    area_between = (
        (east - west)
        / 2
        * when(dy[0] * dy[1] < 0, (dy[0] ** 2 + dy[1] ** 2) / abs_dy_sum).otherwise(
            abs_dy_sum
        )
    )
    edge_pairs = source_edges.join(
        target_edges, ["source", "target", "source_area", "column"]
    ).where(west < east)
    return edge_pairs.groupBy("source", "target", "source_area").agg(
        F.sum(-src.sign * tgt.sign * area_between / 2).alias("area")
    )


def _with_edges(shapes: DataFrame) -> DataFrame:
    """Add each shape's bounding box, ``area`` and ``edges``. Edges run east from (x, y); upper edges have sign 1."""

    def signed_area(edges: Column) -> Column:
        def add_trapezoid(acc: Column, edge: Column) -> Column:
            width = edge.east - edge.x
            return acc + edge.sign * width * (
                edge.y - col("min_lat") + edge.slope * width / 2
            )

        return aggregate(edges, lit(0.0), add_trapezoid)

    def ring_edges(ring: Column) -> Column:
        def build_edge(point: Column, index: Column) -> Column:
            next_point = ring[(index + 1) % size(ring)]
            start = least(point, next_point)
            end = greatest(point, next_point)
            slope = try_divide(end[1] - start[1], end[0] - start[0])
            sign = signum(point[0] - next_point[0]).alias("sign")
            return struct(
                start[0].alias("x"),
                start[1].alias("y"),
                end[0].alias("east"),
                slope.alias("slope"),
                sign,
            )

        return F.filter(transform(ring, build_edge), lambda edge: edge.sign != 0)

    def normalize_winding(edges: Column, ring_number: Column) -> Column:
        sign_factor = signum(signed_area(edges)) * when(ring_number == 0, 1).otherwise(
            -1
        )
        sign_factors = array_repeat(sign_factor, size(edges))
        return zip_with(
            edges,
            sign_factors,
            lambda edge, factor: edge.withField("sign", edge.sign * factor),
        )

    def polygon_edges(rings: Column) -> Column:
        return flatten(transform(transform(rings, ring_edges), normalize_winding))

    with_bbox = shapes.select("shape_id", "rings").withColumns(
        bounding_box(flatten(flatten("rings")))
    )
    with_edges = with_bbox.withColumn(
        "edges", flatten(transform("rings", polygon_edges))
    ).drop("rings")
    derived_columns = {
        "area": signed_area(col("edges")),
        "edge_count": array_size("edges"),
        "level": grid_level(),
    }
    return with_edges.withColumns(derived_columns)


def _join_overlapping_boxes(sources: DataFrame, targets: DataFrame) -> DataFrame:
    """Pair shapes whose bounding boxes overlap, joining at the larger one's grid level, where each covers few cells."""

    def explode_to_cells(shapes: DataFrame, alias: str, levels: Column) -> DataFrame:
        with_levels = (
            shapes.where(col("area") > 0)
            .withColumn("_level", explode(levels))
            .where("_level >= level")
        )
        return explode_grid_cells(with_levels).select(
            *CELL_KEY, struct(*shapes.drop("edges").columns).alias(alias)
        )

    def join_on_cells(
        smaller: DataFrame, smaller_alias: str, larger: DataFrame, larger_alias: str
    ) -> DataFrame:
        probes = explode_to_cells(
            smaller, smaller_alias, larger.agg(collect_set("level")).scalar()
        )
        grid_index = explode_to_cells(larger, larger_alias, array("level"))
        return salted_lookup_join(
            probes, grid_index, CELL_KEY, [smaller_alias], "inner"
        ).select("a", "b")

    candidates = join_on_cells(sources, "a", targets, "b").union(
        join_on_cells(targets, "b", sources, "a")
    )
    west = greatest("a.min_lon", "b.min_lon")
    east = least("a.max_lon", "b.max_lon")
    overlapping = candidates.where(
        (west < east)
        & (greatest("a.min_lat", "b.min_lat") < least("a.max_lat", "b.max_lat"))
    )
    num_strips = ceil(least("a.edge_count", "b.edge_count") / _EDGES_PER_STRIP)
    pairs = overlapping.select(
        "a.shape_id", "b.shape_id", "a.area", west, east, (east - west) / num_strips
    )
    return pairs.toDF(
        "source", "target", "source_area", "west", "east", "column_width"
    ).distinct()


def _clip_edges_to_strips(shapes: DataFrame, pairs: DataFrame, side: str) -> DataFrame:
    """Clip the edges of each pair's source or target shape to the pair's vertical strips."""
    edge, west, east, strip_width = map(col, ("edge", "west", "east", "column_width"))
    edges = shapes.select(col("shape_id").alias(side), "edges")
    edges_in_range = F.filter("edges", lambda e: (e.east > west) & (e.x < east))
    first_strip, last_strip = (
        floor((x - west) / strip_width)
        for x in (greatest(edge.x, west), least(edge.east, east))
    )
    strip_bounds = [west + (col("column") + offset) * strip_width for offset in (0, 1)]
    clipped_edge = edge.withField("west", greatest(edge.x, strip_bounds[0])).withField(
        "east", least(edge.east, strip_bounds[1])
    )
    return (
        salted_lookup_join(pairs, edges, [side], ["source", "target"], "inner")
        .withColumn("edge", explode(edges_in_range))
        .withColumn("column", explode(sequence(first_strip, last_strip)))
        .select(
            "source",
            "target",
            "source_area",
            "column",
            clipped_edge.alias(f"{side}_edge"),
        )
    )
