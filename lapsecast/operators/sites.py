"""Summarize each business site's license records in a single aggregation."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, coalesce, count, count_if, explode, lit, when

from lapsecast.functions.geo import has_valid_coordinates
from lapsecast.functions.text import flag_name, keyword_flags
from lapsecast.operators.joins import lookup_join, salted_lookup_join
from lapsecast.operators.records import (
    SITE,
    recency_struct,
    filter_dated,
    deduplicate_records,
    is_granted,
    service_area,
)
from lapsecast.operators.splits import Span, containing_span_indices
from lapsecast.sources.workspace import materialize

# Keywords used to classify business activities.
ACTIVITY_TERMS = (
    "food",
    "tobacco",
    "liquor",
    "fuel",
    "hair",
    "clothing",
    "tax",
    "event",
    "home repair",
    "vehicle",
    "nail",
    "health club",
)
ACTIVITY_FLAGS = tuple(map(flag_name, ACTIVITY_TERMS))
LOCATION_COLUMNS = (
    "address",
    "city",
    "state_code",
    "zip_code",
    "ward",
    "which_ssa",
    "latitude",
    "longitude",
)
SPAN_COLUMN = "span"

# Activity flags are packed into a bitmask during aggregation.
_ACTIVITIES_COLUMN = "_activities"
_LOCATION_KEY = ("address", "city", "state_code", "zip_code", "latitude", "longitude")


def _location(columns: Sequence[str]) -> Column:
    fields = (
        service_area().alias(column) if column == "which_ssa" else column
        for column in columns
    )
    return when(has_valid_coordinates(), recency_struct(*fields))


def summarize_sites(
    records: DataFrame,
    location_cols: Sequence[str] = (),
    activities: bool = False,
    spans: Sequence[Span] | None = None,
) -> DataFrame:
    """Aggregate dated records to one row per site, with ``first_year``, ``last_year`` and ``last_expiry``.

    ``location_cols`` are taken from the site's latest record with valid coordinates, and ``activities`` adds
    the keyword flags. With ``spans``, each issue date range is summarized independently and identified by
    its index in the ``span`` column. Records are pre-aggregated and repartitioned by site before being
    exploded across the ranges, so the exploded rows are never shuffled.
    """
    max_cols = {"last_year": F.col("issue_year"), "last_expiry": F.col("term_end")}
    if location_cols:
        max_cols["_location"] = _location(location_cols)
    aggregates = [
        F.min("issue_year").alias("first_year"),
        *(F.max(col).alias(name) for name, col in max_cols.items()),
    ]
    if flags := keyword_flags(
        "business_activity", ACTIVITY_TERMS if activities else ()
    ):
        bitmask = sum(
            flag.cast("int") * 2**bit for bit, flag in enumerate(flags.values())
        )
        aggregates.append(bit_or(bitmask).alias(_ACTIVITIES_COLUMN))
    if spans is None:
        sites = records.groupBy(*SITE).agg(*aggregates)
    else:
        periods = records.groupBy(
            *SITE, containing_span_indices("issued", spans).alias(SPAN_COLUMN)
        ).agg(*aggregates)
        sites = merge_summaries(
            periods.repartition(*SITE).withColumn(SPAN_COLUMN, explode(SPAN_COLUMN)),
            by=[SPAN_COLUMN],
        )
    return sites.select(
        "*",
        *(
            (F.col(_ACTIVITIES_COLUMN).bitwiseAND(2**bit) != 0).alias(name)
            for bit, name in enumerate(flags)
        ),
        *(F.col("_location")[column].alias(column) for column in location_cols),
    ).drop("_location", _ACTIVITIES_COLUMN)


def merge_summaries(summaries: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Merge partial site summaries: min of ``first_year``, bitwise OR of the activity bitmask, max of the rest."""
    value_cols = [
        column
        for column in summaries.columns
        if column not in (*SITE, *by, "first_year")
    ]
    aggregates = (
        (bit_or if column == _ACTIVITIES_COLUMN else F.max)(column).alias(column)
        for column in value_cols
    )
    return summaries.groupBy(*SITE, *by).agg(
        F.min("first_year").alias("first_year"), *aggregates
    )


def lifespan_aggregates() -> list[Column]:
    """Return count, first/last issue date and last expiry aggregates for deduplicated records grouped by site."""
    return [
        count("*").alias("records"),
        F.min("issued").alias("first_issued"),
        F.max("issued").alias("last_issued"),
        F.max("term_end").alias("last_expiry"),
    ]


def _expired_before(cutoff_date: date) -> Column:
    return coalesce(F.col("last_expiry") < cutoff_date, lit(False))


def compute_lifespans(records: DataFrame, cutoff_date: date) -> DataFrame:
    """Compute each site's lifespan. ``survived`` is true unless its last known expiry is before ``cutoff_date``."""
    sites = (
        deduplicate_records(filter_dated(records), *SITE, "issued", "term_end")
        .groupBy(*SITE)
        .agg(*lifespan_aggregates())
    )
    return sites.withColumn("survived", ~_expired_before(cutoff_date))


def get_latest_locations(records: DataFrame) -> DataFrame:
    """Return each site's latest location and distinct ``location_count``, using records with valid coordinates."""
    geocoded = records.where(has_valid_coordinates())
    locations = geocoded.groupBy(*SITE, *_LOCATION_KEY).agg(
        F.max(_location(LOCATION_COLUMNS)).alias("latest")
    )
    sites = locations.groupBy(*SITE).agg(
        F.max("latest").alias("latest"), count("*").alias("location_count")
    )
    return sites.select(
        *SITE, *(f"latest.{column}" for column in LOCATION_COLUMNS), "location_count"
    )


def with_latest_names(sites: DataFrame, records: DataFrame) -> DataFrame:
    """Add ``legal_name`` and ``dba_name`` from each site's latest dated record."""
    latest = (
        filter_dated(records)
        .groupBy(*SITE)
        .agg(F.max(recency_struct("legal_name", "dba_name")).alias("latest"))
    )
    return lookup_join(
        sites, latest.select(*SITE, "latest.legal_name", "latest.dba_name"), SITE
    )


def chain_sites(records: DataFrame, as_of_date: date) -> DataFrame:
    """Return the licensed sites of multi-site accounts, flagging those that expired before ``as_of_date``."""
    sites = materialize(
        records.where(is_granted())
        .groupBy(*SITE)
        .agg(
            F.min("issued").alias("first_issued"),
            F.max("term_end").alias("last_expiry"),
        )
        .withColumn("expired", _expired_before(as_of_date))
    )
    chains = sites.groupBy("account_number").agg(
        count("*").alias("chain_sites"), count_if("expired").alias("chain_expired")
    )
    return salted_lookup_join(
        sites, chains.where(F.col("chain_sites") > 1), ["account_number"], SITE, "inner"
    )
