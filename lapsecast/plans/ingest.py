"""Ingest raw license extracts and tract files into validated tables."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from lapsecast.functions.geo import COORDINATE_COLUMNS, has_valid_coordinates
from lapsecast.operators.addresses import (
    ADDRESS,
    GEOCODE_OUTCOMES,
    impute_coordinates,
    lacks_coordinates,
)
from lapsecast.operators.joins import union_by_name
from lapsecast.operators.polygons import BBOX_COLUMNS
from lapsecast.operators.records import (
    RECORD_KEY,
    SITE,
    filter_dated,
    deduplicate_records,
    license_records,
    filter_undated,
)
from lapsecast.operators.tracts import VINTAGES, TractLocator, parse_tract_shapes
from lapsecast.session import run_in_parallel
from lapsecast.sources.geojson import TractFiles
from lapsecast.sources.license_csv import read_license_csv
from lapsecast.sources.outputs import (
    new_version,
    resolve_output_dir,
    read_files,
    read_output,
    require_current_version,
    write_files,
    write_output,
    write_report,
)
from lapsecast.sources.tables import load_table
from lapsecast.sources.workspace import leaves_no_tables, materialize


def _with_validation_status(licenses: DataFrame) -> DataFrame:
    has_invalid_term = col("term_end").isNull() | (col("term_end") < col("term_start"))
    status = (
        when(col("issued").isNull(), "quarantined")
        .when(has_invalid_term, "suspect")
        .otherwise("ok")
    )
    return license_records(licenses).withColumn("verdict", status)


@leaves_no_tables
def ingest_licenses(
    spark: SparkSession,
    csv_path: str,
    output_dir: str | None = None,
    portal_header: bool = False,
    single_line: bool = False,
) -> DataFrame:
    """Load a CSV extract into a typed table and quarantine records without an issue date unchanged.

    Records whose term end is null or precedes the term start are kept with ``verdict`` set to ``suspect``.
    Both tables are replaced atomically, then read back to return each record's dates and validation status.
    Large files are read in parallel. Set ``single_line`` to skip one scan if there are no multiline values.
    """
    output_root = resolve_output_dir(spark, output_dir)
    raw_licenses = materialize(
        read_license_csv(spark, csv_path, portal_header, single_line).distinct()
    )
    with new_version(spark, f"{output_root}/licenses") as version_dir:
        write_files(
            filter_dated(_with_validation_status(raw_licenses)), f"{version_dir}/typed"
        )
        write_files(filter_undated(raw_licenses), f"{version_dir}/quarantine")
    typed, quarantined = read_ingested_licenses(spark, output_root)
    text_columns = ("legal_name", "dba_name", "zip_code")
    date_columns = ("issued", "issue_year", "term_start", "term_end", "approved")
    return typed.unionByName(_with_validation_status(quarantined)).select(
        "license_id", *SITE, *text_columns, *date_columns, "verdict"
    )


def read_ingested_licenses(
    spark: SparkSession, output_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the latest typed and quarantine tables written by :func:`ingest_licenses`."""
    version_dir = require_current_version(spark, f"{output_dir}/licenses")
    return read_files(spark, f"{version_dir}/typed"), read_files(
        spark, f"{version_dir}/quarantine"
    )


def ingest_tract_shapes(
    spark: SparkSession,
    geojson_path: str | Sequence[TractFiles],
    output_dir: str | None = None,
) -> DataFrame:
    """Load GeoJSON tracts into a table of polygon rings with full geoids and report unparseable geometries.

    A string path assumes this library's property names; use :class:`TractFiles` for files with other names.
    """
    output_root = resolve_output_dir(spark, output_dir)
    sources = (
        [TractFiles(geojson_path)] if isinstance(geojson_path, str) else geojson_path
    )
    shapes = write_output(
        parse_tract_shapes(union_by_name(source.read(spark) for source in sources)),
        f"{output_root}/tract_shapes",
    )
    write_report(
        shapes,
        f"{output_root}/shapes_report",
        features=count("*"),
        unreadable=count_if(~col("readable")),
    )
    return shapes.select(
        "feature_id",
        "vintage",
        "geoid",
        "readable",
        "polygons",
        "holes",
        "points",
        *BBOX_COLUMNS,
    )


@leaves_no_tables
def place_in_tract_files(
    spark: SparkSession,
    data_dir: str,
    tract_files: Sequence[TractFiles],
    output_dir: str | None = None,
) -> DataFrame:
    """Ingest tract files and write tract assignments for records with valid coordinates, partitioned by vintage.

    Returns each tract with its feature, record and site counts and its minimum ``license_id``.
    """
    output_root = resolve_output_dir(spark, output_dir)
    shapes = ingest_tract_shapes(spark, tract_files, output_root)
    tracts = shapes.groupBy("vintage", "geoid").agg(count("*").alias("features"))
    vintages = (
        sorted(row.vintage for row in tracts.select("vintage").distinct().collect())
        or VINTAGES
    )
    locator = TractLocator(read_output(spark, f"{output_root}/tract_shapes"), vintages)
    records = deduplicate_records(
        load_table(spark, data_dir, "licenses").where(has_valid_coordinates()),
        *SITE,
        *COORDINATE_COLUMNS,
    )
    vintage_structs = (
        struct(lit(year).alias("vintage"), col(f"geoid_{year}").alias("geoid"))
        for year in vintages
    )
    record_tracts = locator.place(materialize(records), RECORD_KEY).select(
        *RECORD_KEY, *SITE, inline(array(*vintage_structs))
    )
    record_tracts = write_output(
        record_tracts.dropna(subset="geoid"),
        f"{output_root}/record_tracts",
        partition_by=["vintage"],
    )
    counts = record_tracts.groupBy("vintage", "geoid").agg(
        count("*").alias("records"),
        count_distinct(*SITE).alias("sites"),
        F.min("license_id").alias("first_license_id"),
    )
    return tracts.join(counts, ["vintage", "geoid"], "left").fillna(
        0, ["records", "sites"]
    )


@leaves_no_tables
def place_download(
    spark: SparkSession,
    csv_path: str,
    tracts_2000: TractFiles | str,
    tracts_2010: TractFiles | str,
    output_dir: str | None = None,
    portal_header: bool = False,
) -> DataFrame:
    """Spatially join a downloaded license file to census tracts, using one downloaded boundary file per vintage.

    All three files are read in parallel and may be of any size. Writes and returns ``download_tracts``, with
    one row per input row (including duplicates), keyed by its ``row_index`` in the file. A geoid is null if the
    row has no coordinates or falls outside every tract of that vintage.
    """
    sources = [
        replace(
            TractFiles(source) if isinstance(source, str) else source, vintage=vintage
        )
        for vintage, source in zip(VINTAGES, (tracts_2000, tracts_2010))
    ]
    id_columns = ("row_index", "license_id", "legal_name", "dba_name")

    def read_records() -> DataFrame:
        licenses = read_license_csv(
            spark, csv_path, portal_header, position="row_index"
        )
        return materialize(licenses.select(*id_columns, *COORDINATE_COLUMNS))

    def read_shapes(source: TractFiles) -> DataFrame:
        return materialize(source.read(spark))

    records, *shapes = run_in_parallel(
        spark, [read_records, *(partial(read_shapes, source) for source in sources)]
    )
    record_tracts = (
        TractLocator(union_by_name(shapes))
        .place(records, ["row_index"])
        .drop(*COORDINATE_COLUMNS)
    )
    return write_output(
        record_tracts, f"{resolve_output_dir(spark, output_dir)}/download_tracts"
    )


def geocode_backlog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export records missing a latitude, with their raw addresses, to CSV for geocoding."""
    missing_coordinates = load_table(spark, data_dir, "licenses").where(
        lacks_coordinates()
    )
    backlog = deduplicate_records(
        missing_coordinates,
        "license_number",
        *SITE,
        "date_issued",
        "address",
        "city",
        "state_code",
        "zip_code",
    )
    write_output(
        backlog, f"{resolve_output_dir(spark, output_dir)}/geocode_backlog", csv=True
    )
    return backlog


@leaves_no_tables
def geocode_from_known_addresses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute missing coordinates from other records with the same address and assign the 2010 tract.

    Also writes the full license table with imputed rows flagged ``is_geocoded``, the addresses that
    still need an external geocoder, and record counts per outcome.
    """
    output_root = resolve_output_dir(spark, output_dir)
    licenses = load_table(spark, data_dir, "licenses")
    imputed = materialize(impute_coordinates(licenses))
    locator = TractLocator(load_table(spark, data_dir, "tract_shapes"), [2010])
    geocoded_backlog = locator.place(imputed, RECORD_KEY).select(
        *RECORD_KEY, "outcome", *COORDINATE_COLUMNS, "donors", "geoid_2010"
    )
    geocoded_backlog = write_output(geocoded_backlog, f"{output_root}/geocoded_backlog")

    points = geocoded_backlog.where(col("outcome") == "matched").select(
        *RECORD_KEY, struct(*COORDINATE_COLUMNS).alias("found")
    )
    column_updates = {
        axis: coalesce(col("found")[axis], axis) for axis in COORDINATE_COLUMNS
    }
    column_updates["is_geocoded"] = col("found").isNotNull()
    geocoded_licenses = (
        licenses.dropDuplicates(list(RECORD_KEY))
        .join(points, list(RECORD_KEY), "left")
        .withColumns(column_updates)
    )
    write_output(geocoded_licenses.drop("found"), f"{output_root}/geocoded_licenses")
    unmatched = imputed.where(col("outcome") == "unmatched").select(*ADDRESS).distinct()
    write_output(unmatched, f"{output_root}/unmatched_addresses", csv=True)
    outcome_counts = {
        outcome: count_if(col("outcome") == outcome) for outcome in GEOCODE_OUTCOMES
    }
    write_report(geocoded_backlog, f"{output_root}/geocoding_report", **outcome_counts)
    return geocoded_backlog
