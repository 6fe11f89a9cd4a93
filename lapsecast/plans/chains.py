"""Chains: businesses with multiple sites, and businesses whose name matches a national company."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lower, try_divide

from lapsecast.functions.text import plain_name
from lapsecast.operators.fuzzy import best_edit_matches, best_ratio_matches
from lapsecast.operators.joins import salted_lookup_join
from lapsecast.operators.records import RECORD_KEY, deduplicate_records, load_records
from lapsecast.operators.sites import chain_sites
from lapsecast.sources.tables import load_table
from lapsecast.sources.workspace import materialize

_MATCH_COLUMNS = {"name": "business_name", "entry": "company_name"}


def chain_site_status(
    spark: SparkSession, data_dir: str, reporting_day: date = date(2019, 6, 1)
) -> DataFrame:
    """Return when each site of a multi-site business opened, and whether its licenses expired before ``reporting_day``."""
    return chain_sites(load_records(spark, data_dir), reporting_day)


def chain_name_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records and accounts that exactly match each company name, ignoring case, and their share of all records."""
    licenses = load_table(spark, data_dir, "licenses")
    companies = load_table(spark, data_dir, "companies").select(
        lower("company").alias("company_name")
    )
    companies = companies.dropna().distinct()
    keyed_licenses = licenses.withColumn("company_name", lower("legal_name"))
    matches = salted_lookup_join(
        keyed_licenses, companies, ["company_name"], RECORD_KEY, "semi"
    )
    counts = (
        deduplicate_records(matches, "company_name", "account_number")
        .groupBy("company_name")
        .agg(
            count("*").alias("records"),
            count_distinct("account_number").alias("accounts"),
        )
    )
    share = try_divide("records", licenses.agg(count_distinct("license_id")).scalar())
    return (
        companies.join(counts, "company_name", "left")
        .fillna(0)
        .withColumn("share_of_records", share)
    )


def _load_names_and_companies(
    spark: SparkSession, data_dir: str, normalize: Callable[[str], Column]
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct business names with their record counts, and the company names, both normalized."""
    raw_name_counts = (
        deduplicate_records(load_table(spark, data_dir, "licenses"), "legal_name")
        .groupBy("legal_name")
        .count()
    )
    name_counts = raw_name_counts.groupBy(normalize("legal_name").alias("name")).agg(
        F.sum("count").alias("records")
    )
    companies = load_table(spark, data_dir, "companies").select(
        normalize("company").alias("entry")
    )
    return materialize(name_counts).where(col("name") != ""), companies.where(
        col("entry") != ""
    )


def chain_fuzzy_match(
    spark: SparkSession, data_dir: str, above: float = 0.5
) -> DataFrame:
    """Match each business name to the company with the highest Ratcliff/Obershelp similarity, if it exceeds ``above``."""
    matches = best_ratio_matches(
        *_load_names_and_companies(spark, data_dir, lower), above
    )
    return matches.select("name", "entry", "similarity", "records").withColumnsRenamed(
        _MATCH_COLUMNS
    )


def chain_fuzzy_match_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match business names to companies by edit distance, allowing one edit per five characters and ignoring punctuation."""
    return best_edit_matches(
        *_load_names_and_companies(spark, data_dir, plain_name)
    ).withColumnsRenamed(_MATCH_COLUMNS)
