"""Data assembly: build the joined license table that every modelling job reads from the source tables."""

from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, when

from lapsecast.config import LICENSE_RECORDS, RunConfig
from lapsecast.functions import ColumnOrName
from lapsecast.functions.dates import parse_date
from lapsecast.functions.geo import COORDINATE_COLUMNS, has_valid_coordinates
from lapsecast.operators.addresses import WITHHELD_ADDRESS
from lapsecast.operators.enrichment import (
    GOVERNMENT_MEASURES,
    SITE_YEAR_ATTRIBUTES,
    clean_joined_records,
    government_data,
    join_sources,
    count_by_owner,
    build_record_attributes,
    record_tracts,
)
from lapsecast.operators.joins import salted_lookup_join
from lapsecast.operators.records import (
    HOME_CITY,
    HOME_STATE,
    RECORD_KEY,
    SITE,
    deduplicate_records,
    load_records,
)
from lapsecast.operators.tracts import TractLocator
from lapsecast.plans.census import load_demographics, load_macro_series
from lapsecast.session import run_in_parallel
from lapsecast.sources.outputs import (
    resolve_output_dir,
    read_or_build_output,
    write_output,
    write_report,
)
from lapsecast.sources.schemas import LICENSE_DATE_COLUMNS, LICENSE_SCHEMA
from lapsecast.sources.tables import load_table
from lapsecast.sources.workspace import leaves_no_tables, materialize

# License columns required by features, models and target lists.
MODELLING_COLUMNS = (
    "license_id",
    *SITE,
    "legal_name",
    "dba_name",
    "city",
    "state_code",
    "zip_code",
    "ward",
    "ssa",
    *COORDINATE_COLUMNS,
    "business_activity",
    "application_type",
    "license_status",
    "approved_date",
    "date_issued",
    "term_expiration_date",
)
# Columns required by the cleaning step and the standard features.
_REQUIRED_COLUMNS = (
    *RECORD_KEY,
    *SITE,
    "city",
    "state_code",
    "zip_code",
    "ssa",
    *COORDINATE_COLUMNS,
    "business_activity",
)
_REQUIRED_DATE_COLUMNS = ("issued", "term_end")
# Four of the stages have about one row per record, so use stronger compression than the default.
_STAGE_WRITE_OPTIONS = {"compression": "zstd"}


def _load_point_tracts(spark: SparkSession, data_dir: str) -> DataFrame:
    locator = TractLocator(load_table(spark, data_dir, "tract_shapes"))
    return locator.point_tracts(load_table(spark, data_dir, "licenses"))


def _load_license_tracts(spark: SparkSession, data_dir: str) -> DataFrame:
    return record_tracts(
        load_records(spark, data_dir), materialize(_load_point_tracts(spark, data_dir))
    )


def _load_record_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_record_attributes(
        load_records(spark, data_dir), load_table(spark, data_dir, "owners")
    )


@leaves_no_tables
def assign_licenses_to_tracts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each record's 2000 and 2010 census tracts, and report how many records are missing either."""
    output_root = resolve_output_dir(spark, output_dir)
    records = load_records(spark, data_dir)
    license_tracts = write_output(
        _load_license_tracts(spark, data_dir), f"{output_root}/license_tracts"
    )
    total = count_distinct("license_id")
    write_report(
        records,
        f"{output_root}/license_tracts_report",
        records=total,
        without_tract=total - license_tracts.count(),
    )
    return license_tracts


def tract_join_coverage(
    spark: SparkSession, data_dir: str, city: str = HOME_CITY, state: str = HOME_STATE
) -> DataFrame:
    """Count records by the tract vintages they match and by whether their address is in ``city`` and ``state``."""
    licenses = load_table(spark, data_dir, "licenses")
    records = deduplicate_records(
        licenses,
        "account_number",
        *COORDINATE_COLUMNS,
        col("city").eqNullSafe(city).alias("in_city"),
        col("state_code").eqNullSafe(state).alias("in_state"),
        col("address").eqNullSafe(WITHHELD_ADDRESS).alias("is_withheld"),
    )
    has_tract_2000 = col("geoid_2000").isNotNull()
    has_tract_2010 = col("geoid_2010").isNotNull()
    match_status = (
        when(~has_valid_coordinates(), "no_coordinates")
        .when(has_tract_2000 & has_tract_2010, "both")
        .when(has_tract_2010, "only_2010")
        .when(has_tract_2000, "only_2000")
        .otherwise("outside")
    )
    joined = salted_lookup_join(
        records,
        materialize(_load_point_tracts(spark, data_dir)),
        COORDINATE_COLUMNS,
        RECORD_KEY,
        like=licenses,
    )
    return joined.groupBy(match_status.alias("placement"), "in_city", "in_state").agg(
        F.count("*").alias("records"),
        count_distinct("account_number").alias("accounts"),
        count_if("is_withheld").alias("withheld"),
    )


@leaves_no_tables
def license_government_data(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the tract demographics and economic indicators for each license and issue year."""
    license_tracts, demographics = run_in_parallel(
        spark,
        [
            lambda: materialize(_load_license_tracts(spark, data_dir)),
            lambda: materialize(load_demographics(spark, data_dir)),
        ],
    )
    enriched = government_data(
        license_tracts, demographics, load_macro_series(spark, data_dir)
    )
    return write_output(
        enriched, f"{resolve_output_dir(spark, output_dir)}/government_data"
    )


def owner_business_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's named owners, with the number of businesses that share the owner's name."""
    return count_by_owner(load_table(spark, data_dir, "owners"))


@leaves_no_tables
def license_attributes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write service area, renewal count and issue delay for the records of accounts with a named owner."""
    return write_output(
        _load_record_attributes(spark, data_dir),
        f"{resolve_output_dir(spark, output_dir)}/license_attributes",
    )


def _run_stages(
    spark: SparkSession,
    data_dir: str,
    columns: Iterable[ColumnOrName],
    stage: Callable[[str, Callable[[], DataFrame]], DataFrame],
) -> DataFrame:
    """Build the joined table; ``stage(name, build)`` controls where each stage's output is persisted."""
    independent_stages = {
        "point_tracts": _load_point_tracts,
        "demographics": load_demographics,
        "macro_series": load_macro_series,
        "license_attributes": _load_record_attributes,
    }
    point_tracts, demographics, macro, attributes = run_in_parallel(
        spark,
        [
            partial(stage, name, partial(build, spark, data_dir))
            for name, build in independent_stages.items()
        ],
    )
    license_tracts = stage(
        "license_tracts",
        lambda: record_tracts(load_records(spark, data_dir), point_tracts),
    )
    government = stage(
        "government_data", lambda: government_data(license_tracts, demographics, macro)
    )
    licenses = load_table(spark, data_dir, "licenses").select(*columns)
    return stage(
        "joined", lambda: join_sources(licenses, point_tracts, government, attributes)
    )


@leaves_no_tables
def assemble(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all stages and return the joined table, which is written to ``<output_dir>/joined``.

    Each stage is written to its own table. A rerun with the same ``output_dir`` reuses the completed
    stages and rebuilds the rest, so new source data requires a new ``output_dir``.
    """
    output_root = resolve_output_dir(spark, output_dir)
    return _run_stages(
        spark,
        data_dir,
        LICENSE_SCHEMA,
        lambda name, build: read_or_build_output(
            spark, f"{output_root}/{name}", build, _STAGE_WRITE_OPTIONS
        ),
    )


def assemble_for_modelling(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig | None = None,
    also: Iterable[str] = (),
) -> DataFrame:
    """Materialize the joined table as an intermediate table, with only the license columns used for modelling.

    If ``config`` describes a run without plugins, prune them to the columns that run reads plus those in ``also``.
    """
    columns = _get_required_columns(config, also)
    return _run_stages(
        spark,
        data_dir,
        columns,
        lambda _, build: materialize(build(), options=_STAGE_WRITE_OPTIONS),
    )


def _get_required_columns(
    config: RunConfig | None, also: Iterable[str]
) -> list[ColumnOrName]:
    """Return the license columns to select for a run.

    Generators and summaries may read any column. Other runs need only a subset, with parsed rather than raw dates.
    """
    if (
        not config
        or config.generators
        or config.summarize
        or config.input_kind != LICENSE_RECORDS
    ):
        return list(MODELLING_COLUMNS)
    area_columns = (count.area for count in config.area_counts)
    required = {
        *_REQUIRED_COLUMNS,
        *_REQUIRED_DATE_COLUMNS,
        *also,
        *config.features,
        *config.keys,
        *area_columns,
    }
    parsed_dates = (
        parse_date(raw_column).alias(name)
        for raw_column, name in LICENSE_DATE_COLUMNS.items()
        if name in required
    )
    return [
        *(column for column in MODELLING_COLUMNS if column in required),
        *parsed_dates,
    ]


def assemble_joined_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run :func:`assemble` with all license columns and return each record's enrichment columns."""
    enrichment_columns = ("geoid_2010", *GOVERNMENT_MEASURES, *SITE_YEAR_ATTRIBUTES)
    return assemble(spark, data_dir, output_dir).select(
        "license_id", *SITE, "issued", "issue_year", *enrichment_columns
    )


def clean_joined_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the joined table cleaned for modelling: dates parsed, ZIP codes normalized, missing attributes imputed."""
    cleaned_columns = (
        "term_end",
        "zip_code",
        *GOVERNMENT_MEASURES,
        "num_renewals",
        "which_ssa",
        "in_ssa",
    )
    records = clean_joined_records(assemble_for_modelling(spark, data_dir))
    return records.select("license_id", *SITE, "issued", "issue_year", *cleaned_columns)
