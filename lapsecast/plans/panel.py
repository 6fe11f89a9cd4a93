"""Build business site summaries and the labelled business-year panel from license records."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from lapsecast.operators.generators import site_history
from lapsecast.operators.panel import (
    PANEL_KEY,
    build_backtest_cohorts,
    build_censored_panel,
    compute_failure_rates,
    labelled_panel,
    build_labelled_panel,
)
from lapsecast.operators.records import (
    HOME_CITY,
    OBSERVED_UNTIL,
    SITE,
    filter_dated,
    load_records,
)
from lapsecast.operators.sites import (
    ACTIVITY_FLAGS,
    SPAN_COLUMN,
    compute_lifespans,
    get_latest_locations,
    summarize_sites,
)
from lapsecast.operators.splits import TEST, TRAIN, Span, Split
from lapsecast.sources.outputs import resolve_output_dir, write_output, write_report
from lapsecast.sources.schemas import LABEL
from lapsecast.sources.workspace import leaves_no_tables, materialize

FIRST_FULL_YEAR = date(2002, 1, 1)
CUTOFF_YEARS = range(2007, 2018, 2)
FINAL_SPLIT = Split(
    "final",
    Span(FIRST_FULL_YEAR, date(2010, 12, 31)),
    Span(FIRST_FULL_YEAR, OBSERVED_UNTIL),
)


def load_observed_records(
    spark: SparkSession, data_dir: str, until: date = OBSERVED_UNTIL
) -> DataFrame:
    """Load the records issued through the end of the observation period."""
    return filter_dated(load_records(spark, data_dir), until)


def load_observed_sites(
    spark: SparkSession, data_dir: str, location_columns: Sequence[str] = ()
) -> DataFrame:
    """Return a materialized summary of observed sites, with the given columns from their latest location."""
    return materialize(
        summarize_sites(load_observed_records(spark, data_dir), location_columns)
    )


def build_split_panels(
    records: DataFrame, split: Split, location_columns: Sequence[str] = ()
) -> DataFrame:
    """Build a split's labelled train and test panels, tagged by ``set_role``, each using only its own records."""
    sites = summarize_sites(records, location_columns, spans=[split.train, split.test])
    sites = materialize(
        sites.withColumn("set_role", lit([TRAIN, TEST])[col(SPAN_COLUMN)]).drop(
            SPAN_COLUMN
        )
    )
    return build_labelled_panel(sites, by=["set_role"])


def site_lifespans(
    spark: SparkSession, data_dir: str, survival_day: date = date(2019, 1, 1)
) -> DataFrame:
    """Return each site's record count, first and last issue dates, last expiry and survival to ``survival_day``."""
    return compute_lifespans(load_records(spark, data_dir), survival_day)


def site_locations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each site's latest location and report how many sites have had multiple locations."""
    output_root = resolve_output_dir(spark, output_dir)
    sites = write_output(
        get_latest_locations(load_observed_records(spark, data_dir)),
        f"{output_root}/site_locations",
    )
    multi_location_count = count_if(col("location_count") > 1)
    write_report(
        sites,
        f"{output_root}/site_locations_report",
        sites=count("*"),
        with_several_locations=multi_location_count,
    )
    return sites


def activity_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each site by the keywords found in the business activities of any of its licenses."""
    return summarize_sites(
        load_observed_records(spark, data_dir), activities=True
    ).select(*SITE, *ACTIVITY_FLAGS)


def business_year_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per site and year in business, labelled 1 in the year it permanently stopped renewing."""
    return labelled_panel(load_observed_sites(spark, data_dir))


@leaves_no_tables
def censored_labels(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    city: str = HOME_CITY,
    until: date = date(2016, 12, 31),
) -> DataFrame:
    """Write the city's panel with right-censored labels, null if a license expires after the last observed year."""
    has_valid_term = col("term_end") > col("term_start")
    records = load_observed_records(spark, data_dir, until).where(
        (col("city") == city) & has_valid_term
    )
    panel = build_censored_panel(materialize(summarize_sites(records))).select(
        *PANEL_KEY, LABEL
    )
    return write_output(
        panel, f"{resolve_output_dir(spark, output_dir)}/censored_labels"
    )


def nonrenewals_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count renewed and nonrenewed businesses per panel year for the trend chart."""
    return compute_failure_rates(
        build_labelled_panel(load_observed_sites(spark, data_dir))
    )


@leaves_no_tables
def baseline_failure_rates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    split: Split = FINAL_SPLIT,
) -> DataFrame:
    """Write the nonrenewal rate for each training year and the test year to CSV."""
    rates = compute_failure_rates(
        build_split_panels(load_records(spark, data_dir), split), by=["set_role"]
    )
    rates = rates.withColumn(
        "final_year", F.max("panel_year").over(Window.partitionBy("set_role"))
    )
    baseline_rates = rates.where(
        (col("set_role") == TRAIN) | (col("panel_year") == col("final_year"))
    ).drop("final_year")
    return write_output(
        baseline_rates,
        f"{resolve_output_dir(spark, output_dir)}/baseline_failure_rates",
        csv=True,
    )


def site_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute renewal, relocation, expansion and issue delay features for each business-year from prior years."""
    return site_history(
        build_labelled_panel(load_observed_sites(spark, data_dir)),
        load_records(spark, data_dir),
    )


def renewal_backtest_cohorts(
    spark: SparkSession, data_dir: str, cutoff_years: Sequence[int] = CUTOFF_YEARS
) -> DataFrame:
    """Return the sites due for renewal within two years of each cutoff, and whether they renewed."""
    return build_backtest_cohorts(load_records(spark, data_dir), cutoff_years)
