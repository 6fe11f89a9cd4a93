"""License-level renewals and lapses, and nonrenewals by business activity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    count,
    flatten,
    sort_array,
    struct,
    transform,
    when,
    year,
)

from lapsecast.operators.counting import frequencies
from lapsecast.operators.joins import lookup_join, salted_lookup_join
from lapsecast.operators.panel import nonrenewals, filter_known_outcomes
from lapsecast.operators.profiling import compute_histograms
from lapsecast.operators.records import (
    OBSERVED_UNTIL,
    RECORD_KEY,
    SITE,
    filter_dated,
    deduplicate_records,
    is_granted_renewal,
    load_records,
)
from lapsecast.plans.panel import load_observed_records, load_observed_sites
from lapsecast.sources.outputs import resolve_output_dir, write_output
from lapsecast.sources.tables import load_table
from lapsecast.sources.workspace import materialize


def lapsed_licenses(records: DataFrame, last_year: int) -> DataFrame:
    """Return licenses whose last granted renewal expired in or before ``last_year``, with their ``lapse_year``."""
    renewals = records.where(is_granted_renewal()).dropna(subset="license_number")
    expiry_years = renewals.groupBy("license_number").agg(
        year(F.max("term_end")).alias("lapse_year")
    )
    return expiry_years.where(col("lapse_year") <= last_year)


def renewal_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records of licenses renewed more than once, with a sorted array of renewal years.

    Renewals are stored as per-year counts until the final step, so frequent renewals do not inflate the arrays.
    """
    records = load_records(spark, data_dir).dropna(subset="license_number")
    unique_records = deduplicate_records(records, "license_number", "issue_year")
    renewals = deduplicate_records(
        filter_dated(records).where(is_granted_renewal()),
        "license_number",
        "issue_year",
    )
    histories = (
        renewals.groupBy("license_number", "issue_year")
        .agg(count("*").cast("int").alias("times"))
        .groupBy("license_number")
        .agg(
            sort_array(collect_list(struct("issue_year", "times"))).alias(
                "renewal_years"
            ),
            F.sum("times").cast("int").alias("renewals"),
        )
        .where(col("renewals") > 1)
    )
    expanded_years = flatten(
        transform(
            "renewal_years", lambda entry: array_repeat(entry.issue_year, entry.times)
        )
    )
    unique_records = salted_lookup_join(
        unique_records, histories, ["license_number"], RECORD_KEY, "inner", like=records
    )
    return unique_records.withColumn("renewal_years", expanded_years)


def lapsed_license_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    last_year: int = OBSERVED_UNTIL.year,
) -> DataFrame:
    """Write all records of lapsed licenses (presumed failures) and the lapse count per year."""
    output_root = resolve_output_dir(spark, output_dir)
    lapsed = materialize(lapsed_licenses(load_records(spark, data_dir), last_year))
    yearly_counts = lapsed.groupBy("lapse_year").agg(
        count("*").alias("lapsed_licenses")
    )
    write_output(yearly_counts, f"{output_root}/lapses_per_year", csv=True)
    licenses = load_table(spark, data_dir, "licenses").drop("location_text")
    records = salted_lookup_join(
        licenses.distinct(),
        lapsed,
        ["license_number"],
        RECORD_KEY,
        "inner",
        like=licenses,
    )
    records = write_output(records, f"{output_root}/lapsed_records")
    return records.select(
        "license_id", "license_number", "lapse_year", *SITE, "ward", "business_activity"
    )


def lapse_year_histogram(
    spark: SparkSession,
    data_dir: str,
    last_year: int = OBSERVED_UNTIL.year,
    bins: int = 20,
) -> DataFrame:
    """Compute an equal-width histogram of license lapse years."""
    lapsed = lapsed_licenses(load_records(spark, data_dir), last_year)
    return compute_histograms(lapsed, ["lapse_year"], bins).drop("column_name")


def lapses_by_ward(
    spark: SparkSession, data_dir: str, last_year: int = OBSERVED_UNTIL.year
) -> DataFrame:
    """Count lapsed records and licenses per ward for the ward map, including wards with zero lapses."""
    records = load_records(spark, data_dir)
    group_keys = ["license_number", "ward"]
    record_counts = (
        deduplicate_records(records.dropna(subset="ward"), *group_keys)
        .groupBy(group_keys)
        .count()
    )
    by_ward = lookup_join(
        record_counts, lapsed_licenses(records, last_year), ["license_number"]
    ).groupBy("ward")
    return by_ward.agg(
        F.sum(when(col("lapse_year").isNotNull(), col("count")).otherwise(0)).alias(
            "lapsed_records"
        ),
        count("lapse_year").alias("lapsed_licenses"),
        F.min("lapse_year").alias("first_lapse_year"),
        F.max("lapse_year").alias("last_lapse_year"),
    )


def nonrenewals_by_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank business activities by nonrenewal count; a site counts once for each of its activities."""
    nonrenewed_sites = nonrenewals(
        filter_known_outcomes(load_observed_sites(spark, data_dir))
    ).select(*SITE)
    activities = (
        load_observed_records(spark, data_dir)
        .select(*SITE, "business_activity")
        .distinct()
    )
    return frequencies(
        lookup_join(activities, nonrenewed_sites, SITE, "inner"),
        "business_activity",
        "nonrenewals",
        "activity_rank",
    )
