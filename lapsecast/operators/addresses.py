"""Geocode license records from other records with the same address, without an external service."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, translate, when

from lapsecast.functions.geo import COORDINATE_COLUMNS, has_valid_coordinates
from lapsecast.functions.numbers import all_of
from lapsecast.functions.text import squeeze_spaces
from lapsecast.operators.joins import salted_lookup_join
from lapsecast.operators.records import RECORD_KEY, deduplicate_records
from lapsecast.sources.workspace import materialize

ADDRESS = ("address", "city", "state_code")
WITHHELD_ADDRESS = "[WITHHELD]"
GEOCODE_OUTCOMES = ("no_address", "unmatched", "matched")


def lacks_coordinates() -> Column:
    """Return whether the record still needs geocoding."""
    return col("latitude").isNull() | col("latitude").isNaN()


def _address_key() -> list[Column]:
    upper_case = (
        translate(column, string.ascii_lowercase, string.ascii_uppercase)
        for column in ADDRESS
    )
    return [
        squeeze_spaces(text).alias(column) for column, text in zip(ADDRESS, upper_case)
    ]


def _has_address_key() -> Column:
    is_complete = all_of(col(column) != "" for column in ADDRESS) & (
        col("address") != WITHHELD_ADDRESS
    )
    return coalesce(is_complete, lit(False))


def build_address_lookup(licenses: DataFrame) -> DataFrame:
    """Return the most frequent coordinates and their record count (``donors``) per address, ignoring case and spacing.

    Ties are broken by the latest record. (0, 0) is a placeholder and is excluded.
    """
    is_geocoded = has_valid_coordinates() & (
        (col("latitude") != 0) | (col("longitude") != 0)
    )
    geocoded = deduplicate_records(
        licenses.where(is_geocoded), *_address_key(), *COORDINATE_COLUMNS
    ).where(_has_address_key())
    point_counts = geocoded.groupBy(*ADDRESS, *COORDINATE_COLUMNS).agg(
        count("*").alias("donors"), F.max("license_id").alias("newest")
    )
    most_frequent = point_counts.groupBy(*ADDRESS).agg(
        F.max(struct("donors", "newest", *COORDINATE_COLUMNS)).alias("best")
    )
    return most_frequent.select(
        *ADDRESS, "best.latitude", "best.longitude", "best.donors"
    )


def impute_coordinates(licenses: DataFrame) -> DataFrame:
    """Return each record missing coordinates with its normalized address, ``outcome`` and any matched coordinates."""
    missing_coordinates = materialize(
        deduplicate_records(licenses.where(lacks_coordinates()), *_address_key())
    )
    joined = salted_lookup_join(
        missing_coordinates, build_address_lookup(licenses), ADDRESS, RECORD_KEY
    )
    outcome = (
        when(~_has_address_key(), "no_address")
        .when(col("donors").isNull(), "unmatched")
        .otherwise("matched")
    )
    return joined.withColumn("outcome", outcome).fillna({"donors": 0})
