"""Exploratory analysis of the license extract: missing values, license types and term lengths."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    explode,
    greatest,
    least,
    lit,
    when,
)

from lapsecast.functions.arrays import conditional_array
from lapsecast.functions.dates import calendar_years_between
from lapsecast.functions.numbers import percent, integer_divide
from lapsecast.operators.counting import estimate_distinct, frequencies, profile_nulls
from lapsecast.operators.joins import with_group_stats
from lapsecast.operators.ranking import top_n_per_group
from lapsecast.operators.records import (
    HOME_CITY,
    HOME_STATE,
    SITE,
    filter_dated,
    deduplicate_records,
    load_records,
)
from lapsecast.sources.schemas import LICENSE_DATE_COLUMNS
from lapsecast.sources.tables import load_table

# The year from which the city issued two-year licenses instead of one-year licenses.
TWO_YEAR_TERMS_FROM = 2007
DAYS_PER_BIN = 30
TWO_YEARS_IN_DAYS = 730


def license_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing, empty and unparseable values in every column of the extract."""
    return profile_nulls(
        load_table(spark, data_dir, "licenses"), "license_id", LICENSE_DATE_COLUMNS
    )


def licenses_by_type_and_year(
    spark: SparkSession, data_dir: str, city: str = HOME_CITY
) -> DataFrame:
    """Count the city's records per application type and year; ``in_chart`` flags rows for the overview chart."""
    records = (
        filter_dated(load_records(spark, data_dir))
        .where(col("city") == city)
        .dropna(subset="application_type")
    )
    group_keys = ["application_type", "issue_year"]
    counts = (
        deduplicate_records(records, *group_keys)
        .groupBy(*group_keys)
        .agg(count("*").alias("records"))
    )
    in_chart = col("application_type").isin("ISSUE", "RENEW") & col(
        "issue_year"
    ).between(TWO_YEAR_TERMS_FROM, 2018)
    counts = with_group_stats(counts, ["issue_year"], of_year=F.sum("records"))
    return counts.withColumns(
        {"pct_of_year": percent("records", "of_year"), "in_chart": in_chart}
    ).drop("of_year")


def license_duration_histogram(
    spark: SparkSession, data_dir: str, city: str = HOME_CITY
) -> DataFrame:
    """Bin the city's license durations by roughly a month, before and after the switch to two-year terms.

    Records are pre-aggregated by duration in days, so the row count in later steps is bounded by the date range.
    """
    days = col("days")
    terms = deduplicate_records(
        load_records(spark, data_dir).where(col("city") == city),
        (col("issue_year") >= TWO_YEAR_TERMS_FROM).alias("since_2007"),
        datediff("term_end", "term_start").alias("days"),
    )
    counts = (
        terms.groupBy("since_2007", "days")
        .count()
        .where(col("since_2007").isNotNull() & (days >= 0))
    )
    counts = with_group_stats(
        counts, [], bins=greatest(ceil(F.max(days) / DAYS_PER_BIN), lit(1))
    )
    era_window = Window.partitionBy("since_2007")
    min_days = F.min(days).over(era_window)
    max_days = F.max(days).over(era_window)
    bin_index = integer_divide(
        col("bins") * (days - min_days), greatest(max_days - min_days, lit(1))
    )
    return (
        counts.withColumn("bin_index", least(bin_index, col("bins") - 1).cast("int"))
        .groupBy("since_2007", "bin_index")
        .agg(
            F.sum("count").alias("records"),
            F.min(days).alias("min_days"),
            F.max(days).alias("max_days"),
            F.sum(when(days <= TWO_YEARS_IN_DAYS, col("count")).otherwise(0)).alias(
                "within_two_years"
            ),
        )
        .withColumn("share_of_era", col("records") / F.sum("records").over(era_window))
    )


def category_frequencies(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = (
        "license_description",
        "business_activity",
        "license_status",
        "state_code",
    ),
) -> DataFrame:
    """Rank the values of the main categorical columns by frequency, with record counts and percentages."""
    records = deduplicate_records(load_table(spark, data_dir, "licenses"), *columns)
    unpivoted = records.unpivot([], list(columns), "column_name", "category")
    return frequencies(
        unpivoted, "category", "records", "category_rank", by=["column_name"]
    )


def activity_mix_by_term(
    spark: SparkSession, data_dir: str, limit: int = 20
) -> DataFrame:
    """Return the most common business activities for terms of under 1, at least 1 and at least 6 calendar years."""
    term = col("term")
    bands = {"under_1": term < 1, "from_1": term >= 1, "from_6": term >= 6}
    records = load_records(spark, data_dir).dropna(subset="business_activity")
    counts = (
        deduplicate_records(
            records,
            "business_activity",
            calendar_years_between("term_start", "term_end").alias("term"),
        )
        .withColumn(
            "term_band",
            explode(
                conditional_array(
                    (condition, lit(band)) for band, condition in bands.items()
                )
            ),
        )
        .groupBy("term_band", "business_activity")
        .agg(count("*").alias("records"))
    )
    counts = with_group_stats(counts, ["term_band"], of_band=F.sum("records"))
    percentages = counts.withColumn("pct", percent("records", "of_band")).drop(
        "of_band"
    )
    return top_n_per_group(
        percentages,
        ["term_band"],
        [desc("records"), "business_activity"],
        limit,
        "activity_rank",
    )


def license_description_profile(
    spark: SparkSession,
    data_dir: str,
    city: str = HOME_CITY,
    state: str = HOME_STATE,
    excluded_state: str = "QW",
) -> DataFrame:
    """Count missing activities, capacity changes and out-of-state accounts per license type in the city.

    Records from ``excluded_state`` are assumed to be outside the city and are filtered out.
    """
    in_city = (col("city") == city) & ~col("state_code").eqNullSafe(excluded_state)
    records = deduplicate_records(
        load_table(spark, data_dir, "licenses")
        .where(in_city)
        .dropna(subset="license_description"),
        "license_description",
        col("business_activity").isNull().alias("lacks_activity"),
        (col("application_type") == "C_CAPA").alias("changes_capacity"),
        when(~col("state_code").eqNullSafe(state), col("account_number")).alias(
            "other_state_account"
        ),
    )
    return records.groupBy("license_description").agg(
        count("*").alias("records"),
        count_if("lacks_activity").alias("missing_activity"),
        (count_if("lacks_activity") / count("*")).alias("missing_share"),
        count_if("changes_capacity").alias("capacity_changes"),
        count_distinct("other_state_account").alias("other_state_accounts"),
    )


def approx_distinct_sites(
    spark: SparkSession,
    data_dir: str,
    dimensions: Sequence[str] = ("issue_year", "ward", "license_description"),
) -> DataFrame:
    """Estimate distinct site and account counts, overall and by year, ward and license type."""
    distinct_keys = {"approx_sites": SITE, "approx_accounts": ["account_number"]}
    return estimate_distinct(
        filter_dated(load_records(spark, data_dir)), dimensions, distinct_keys
    )
