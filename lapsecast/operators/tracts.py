"""Census tract identifiers, geometry parsing and point-in-polygon lookup."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, col, concat, flatten, lit, when

from lapsecast.functions.geo import (
    COORDINATE_COLUMNS,
    has_valid_coordinates,
    parse_polygons,
)
from lapsecast.operators.joins import salted_lookup_join
from lapsecast.operators.polygons import PolygonIndex, bounding_box
from lapsecast.sources.workspace import materialize

VINTAGES = (2000, 2010)
WATER_TRACT_CODE = "990000"
# Column in the joined table holding the 2010 tract that contains the record's own coordinates.
POINT_TRACT = "point_geoid"


def geoid() -> Column:
    """Build the GEOID of a ``tract_shapes`` row from its state, county and tract codes."""
    return concat("state_fips", "county_fips", "tract_code").alias("geoid")


def get_land_tracts(tract_shapes: DataFrame, vintage: int = 2010) -> DataFrame:
    """Return the distinct GEOIDs of a vintage, excluding water-only tracts."""
    is_land_tract = (col("vintage") == vintage) & (
        col("tract_code") != WATER_TRACT_CODE
    )
    return tract_shapes.where(is_land_tract).select(geoid()).distinct()


def parse_tract_shapes(tract_shapes: DataFrame) -> DataFrame:
    """Parse each feature into ``rings`` and count its parts. Unparseable ones are flagged and kept with null rings."""
    rings = flatten("rings")
    points = flatten(rings)
    counts = {
        "polygons": array_size("rings"),
        "holes": array_size(rings) - array_size("rings"),
        "points": array_size(points),
    }
    return tract_shapes.withColumn("rings", parse_polygons("geometry_json")).select(
        *tract_shapes.columns,
        geoid(),
        col("rings").isNotNull().alias("readable"),
        *(coalesce(count, lit(0)).alias(name) for name, count in counts.items()),
        *(bound.alias(name) for name, bound in bounding_box(points).items()),
        "rings",
    )


class TractLocator:
    """Maps points to tracts as ``geoid_<vintage>``. Where tracts overlap, the smallest GEOID is used."""

    def __init__(self, tract_shapes: DataFrame, vintages: Sequence[int] = VINTAGES):
        shapes = tract_shapes.where(col("vintage").isin(*vintages)).select(
            "vintage", geoid(), "geometry_json"
        )
        # Parsing geometry is CPU-intensive relative to its input size, so repartition across all cores first.
        shapes = shapes.repartition(
            tract_shapes.sparkSession.sparkContext.defaultParallelism, "geometry_json"
        )
        shapes = shapes.groupBy("vintage", "geometry_json").agg(
            F.min("geoid").alias("geoid")
        )
        self._vintages = vintages
        self._index = PolygonIndex(
            shapes.select(
                "vintage", "geoid", parse_polygons("geometry_json").alias("rings")
            )
        )

    def point_tracts(self, rows: DataFrame) -> DataFrame:
        """Return the tracts of each distinct point, omitting unmatched points. Duplicates are tested only once."""
        matches = self._index.containing(
            rows.where(has_valid_coordinates()).select(*COORDINATE_COLUMNS).distinct()
        )
        return matches.groupBy(*COORDINATE_COLUMNS).agg(
            *(
                F.min(when(col("vintage") == year, col("geoid"))).alias(f"geoid_{year}")
                for year in self._vintages
            )
        )

    def place(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Add tract GEOIDs to every row, or null where no tract contains it. ``keys`` identify a row."""
        return salted_lookup_join(
            rows,
            materialize(self.point_tracts(rows)),
            COORDINATE_COLUMNS,
            spread_by=keys,
        )
