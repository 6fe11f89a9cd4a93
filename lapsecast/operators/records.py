"""Load and filter license records. Each record is one issuance, renewal or change of a license.

Extracts contain duplicate rows, identified by ``license_id``. Duplicates do not affect min/max aggregates,
so records are deduplicated only where they are counted or listed, and only on the required columns.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, year

from lapsecast.functions import ColumnOrName
from lapsecast.functions.arrays import evaluate_once
from lapsecast.functions.dates import parse_date
from lapsecast.functions.text import code_text
from lapsecast.sources.schemas import LICENSE_DATE_COLUMNS
from lapsecast.sources.tables import load_table

RECORD_KEY = ("license_id",)
SITE = ("account_number", "site_number")

# The end of the last year that the extract covers in full; later records say little about renewal.
OBSERVED_UNTIL = date(2018, 12, 31)
HOME_CITY = "VELMARRA"
HOME_STATE = "ZL"


def with_dates(licenses: DataFrame) -> DataFrame:
    """Add a parsed date for each date string column present (``issued``, ``term_end``, ...) and ``issue_year``."""
    dates = {
        name: parse_date(raw_col)
        for raw_col, name in LICENSE_DATE_COLUMNS.items()
        if raw_col in licenses.columns
    }
    records = licenses.withColumns(dates).withColumn(
        "issued", evaluate_once(col("issued"))
    )
    return records.withColumn("issue_year", year("issued"))


def license_records(licenses: DataFrame) -> DataFrame:
    """Parse the dates and clean the ZIP codes of raw license rows."""
    return with_dates(licenses).withColumn("zip_code", code_text("zip_code"))


def load_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the licenses table from ``data_dir`` and apply :func:`license_records`."""
    return license_records(load_table(spark, data_dir, "licenses"))


def deduplicate_records(records: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Select ``license_id`` and the given columns, and drop duplicate rows."""
    return records.select("license_id", *columns).distinct()


def filter_dated(records: DataFrame, end_date: date | None = None) -> DataFrame:
    """Return records that have an issue date, optionally only those issued on or before ``end_date``."""
    return records.where(
        col("issued") <= end_date if end_date else col("issued").isNotNull()
    )


def filter_undated(licenses: DataFrame) -> DataFrame:
    """Return the unmodified raw rows whose issue date is missing or unparseable."""
    return licenses.where(parse_date("date_issued").isNull())


def is_granted() -> Column:
    """Return whether the record's license was granted."""
    return col("license_status").eqNullSafe("AAI")


def is_granted_renewal() -> Column:
    """Return whether the record is a granted renewal."""
    return col("application_type").eqNullSafe("RENEW") & is_granted()


def service_area() -> Column:
    """Return the record's special service area, or 0 if it has none."""
    return coalesce("ssa", lit(0))


def recency_struct(*columns: ColumnOrName) -> Column:
    """Wrap the columns in a struct that sorts by issue date, then ID, so ``max`` selects the latest record."""
    return struct("issued", "license_id", *columns)
