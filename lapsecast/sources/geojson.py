"""Read and write census tracts as GeoJSON feature collections."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    assert_true,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    format_string,
    from_json,
    instr,
    length,
    lit,
    nullif,
    pmod,
    regexp_extract,
    regexp_replace,
    struct,
    substr,
    substring,
    to_json,
    when,
    xxhash64,
)

from lapsecast.functions.geo import parse_polygons
from lapsecast.operators.ranking import with_running_totals
from lapsecast.sources.quoted_text import (
    QuoteAwareCounter,
    compute_running_totals,
    concat_fragments,
    count_occurrences,
)
from lapsecast.sources.schemas import SCHEMAS, to_ddl

PROPERTY_SCHEMA = {
    name: dtype
    for name, dtype in SCHEMAS["tract_shapes"].items()
    if name != "geometry_json"
}
GEOID_PARTS = ("state_fips", "county_fips", "tract_code")
# The properties that hold the tract key in Census Bureau files, by vintage.
CENSUS_GEOID_PROPERTIES = {
    2000: ("STATEFP00", "COUNTYFP00", "TRACTCE00"),
    2010: ("GEOID",),
}

# Each feature collection must fit in the memory of the task that writes it.
FEATURES_PER_FILE = 250

# Matches JSON text up to the first opening brace outside a string literal.
_OBJECT_PREFIX_PATTERN = r'\A(?:[^{"]++|"(?:[^"\\]++|\\.)*+")*+'


@dataclass(frozen=True)
class TractFiles:
    """A source of tract feature collections stored under ``path``.

    ``key_properties`` are the string properties concatenated to form the geoid. If ``vintage`` is None, every
    feature must have its own vintage property.
    """

    path: str
    key_properties: Sequence[str] = GEOID_PARTS
    vintage: int | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the features into the ``tract_shapes`` schema. A missing key or vintage fails the job.

        A missing ``feature_id`` defaults to a hash of the file path and the feature's position in the file.
        """
        property_schema = {
            **PROPERTY_SCHEMA,
            **dict.fromkeys(self.key_properties, "string"),
        }
        geoid = concat(*(nullif(col(name), lit("")) for name in self.key_properties))
        vintage = col("vintage") if self.vintage is None else lit(self.vintage)
        required_properties = ", ".join(
            [*self.key_properties, *(["vintage"] if self.vintage is None else [])]
        )
        error_message = concat(
            "file", lit(f" has a feature without its tract key ({required_properties})")
        )
        key_check = assert_true(
            geoid.isNotNull() & vintage.isNotNull(), error_message
        ).isNull()

        geoid_parts = (
            substring(geoid, 1, 2),
            substring(geoid, 3, 3),
            substr(geoid, lit(6)),
        )
        if len(self.key_properties) == len(GEOID_PARTS):
            geoid_parts = map(col, self.key_properties)
        feature_id = coalesce("feature_id", xxhash64("file", "position"))
        columns = {
            "feature_id": feature_id,
            "vintage": vintage,
            **dict(zip(GEOID_PARTS, geoid_parts)),
        }
        features = read_geojson(spark, self.path, to_ddl(property_schema)).where(
            key_check
        )
        return features.withColumns(columns).select(*SCHEMAS["tract_shapes"])


def to_geojson_feature(features: DataFrame) -> Column:
    """Serialize a row as a GeoJSON feature, with ``geometry_json`` as geometry and all other columns as properties.

    Unparseable geometries are written as ``null`` so they do not corrupt the output file.
    """
    geometry = when(
        parse_polygons("geometry_json").isNotNull(), col("geometry_json")
    ).otherwise("null")
    properties = to_json(struct(*features.drop("geometry_json").columns))
    return format_string(
        '{"type":"Feature","properties":%s,"geometry":%s}', properties, geometry
    )


def write_geojson(
    features: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> None:
    """Serialize rows with :func:`to_geojson_feature` and write them as feature collections of bounded size."""
    num_files = max(1, math.ceil(features.count() / FEATURES_PER_FILE))
    features_json = array_join(collect_list("feature"), ",")
    (
        features.select(*partition_by, to_geojson_feature(features).alias("feature"))
        .groupBy(*partition_by, pmod(xxhash64("feature"), lit(num_files)).alias("file"))
        .agg(
            format_string(
                '{"type":"FeatureCollection","features":[%s]}', features_json
            ).alias("value")
        )
        .drop("file")
        .write.option("maxRecordsPerFile", 1)
        .partitionBy(*partition_by)
        .text(path)
    )


def write_tract_geojson(shapes: DataFrame, path: str) -> None:
    """Write ``tract_shapes`` as GeoJSON partitioned by vintage, using its column names as property names."""
    write_geojson(shapes.select(*SCHEMAS["tract_shapes"]), path, ["vintage"])


def read_geojson(spark: SparkSession, path: str, properties_ddl: str) -> DataFrame:
    """Read one row per feature, with ``file``, ``position``, the declared properties and ``geometry_json``.

    Geometry is kept as a JSON string, so a file can mix Polygons, MultiPolygons and invalid geometries. Files may
    have any size and formatting: they are split on closing braces and read in parallel, with each task holding at
    most one feature at a time. A truncated file fails the job.
    """
    objects = _extract_top_level_objects(
        spark.read.text(path, lineSep="}", recursiveFileLookup=True)
    )
    schema = f"type string, properties struct<{properties_ddl}>, geometry string"
    array_elements = objects.where(col("lead").rlike(r"[\[,]\s*\z"))
    parsed = array_elements.select(
        "file",
        "position",
        explode(array(from_json("json", schema, {"mode": "FAILFAST"}))),
    )
    element = col("col")
    features = parsed.where(
        (element.type == "Feature")
        | element.properties.isNotNull()
        | element.geometry.isNotNull()
    )
    return features.select(
        "file", "position", "col.properties.*", element.geometry.alias("geometry_json")
    )


def _extract_top_level_objects(raw_fragments: DataFrame) -> DataFrame:
    """Extract each object one level below a file's root object as ``json``, with its preceding text as ``lead``."""
    structural_chars = regexp_replace("value", r'\\.|[^\\"{\[\]]+', "")
    quote_count = count_occurrences(structural_chars, '"')

    def get_depth_deltas(starts_quoted: int) -> tuple[Column, Column]:
        unquoted = regexp_replace(
            concat(lit('"' * starts_quoted), structural_chars), '"[^"]*"?', ""
        )
        ends_in_brace = (1 + quote_count + starts_quoted) % 2
        return count_occurrences(unquoted, "{") - ends_in_brace, count_occurrences(
            unquoted, "["
        ) - count_occurrences(unquoted, "]")

    fragments, file_totals = compute_running_totals(
        raw_fragments,
        quote_count,
        dict(
            zip(
                ("braces", "brackets"),
                map(QuoteAwareCounter, get_depth_deltas(0), get_depth_deltas(1)),
            )
        ),
    )
    if malformed_file := file_totals.where(
        "_ends_quoted OR braces > 0 OR brackets != 0"
    ).first():
        raise ValueError(f"{malformed_file['_file']} is cut off, or is not JSON")

    with_end_flags = fragments.withColumn(
        "ends", (~col("_ends_quoted") & (col("braces") == 1)).cast("int")
    )
    with_end_counts = with_running_totals(
        with_end_flags, ["_file"], ["_piece"], ["ends"]
    )
    position = (col("running_ends") - col("ends")).alias("position")
    objects = with_end_counts.where(position < col("total_ends")).groupBy(
        col("_file").alias("file"), position
    )
    objects = objects.agg(concat(concat_fragments("}"), lit("}")).alias("json"))
    after_root_brace = substr(
        "json", when(col("position") == 0, instr("json", "{") + 1).otherwise(1)
    )
    objects = objects.withColumn("json", after_root_brace).withColumn(
        "lead", regexp_extract("json", _OBJECT_PREFIX_PATTERN, 0)
    )
    return objects.withColumn("json", substr("json", length("lead") + 1))
