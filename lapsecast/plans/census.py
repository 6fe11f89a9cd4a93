"""Prepare the census and economic tables that licenses are joined to."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from lapsecast.operators.demographics import (
    union_demographic_sources,
    macro_series,
    merge_demographics,
    sheet_shares,
)
from lapsecast.sources.census_files import CENSUS_PERIODS, read_census_folders
from lapsecast.sources.outputs import (
    find_current_version,
    resolve_output_dir,
    read_files,
    write_output,
    write_report,
)
from lapsecast.sources.tables import load_table


def load_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load demographics by tract and period from the unified table, falling back to the census source tables."""
    if unified_path := find_current_version(spark, f"{data_dir}/demographics"):
        return read_files(spark, unified_path)
    return merge_demographics(
        union_demographic_sources(
            *(load_table(spark, data_dir, source) for source in CENSUS_PERIODS)
        )
    )


def load_macro_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the annual economic indicators from ``data_dir``."""
    return macro_series(
        load_table(spark, data_dir, "unemployment"),
        load_table(spark, data_dir, "metro_output"),
    )


def extract_survey_sheets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Combine the downloaded 2005-09 age and education sheets into one table of shares per tract."""
    shares = sheet_shares(load_table(spark, data_dir, "survey_sheets"))
    return write_output(shares, f"{resolve_output_dir(spark, output_dir)}/sheet_shares")


def unify_census_files(
    spark: SparkSession, census_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the available census downloads into one table, and report the number of rows with a null geoid."""
    output_root = resolve_output_dir(spark, output_dir)
    demographics = union_demographic_sources(
        *(read_census_folders(spark, census_dir, source) for source in CENSUS_PERIODS)
    )
    write_report(
        demographics,
        f"{output_root}/demographics_report",
        without_geoid=count_if(col("geoid").isNull()),
    )
    return write_output(merge_demographics(demographics), f"{output_root}/demographics")


def annual_macro_series(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the annual economic indicators: mean monthly unemployment rate and metro GDP."""
    return write_output(
        load_macro_series(spark, data_dir),
        f"{resolve_output_dir(spark, output_dir)}/macro_series",
    )
