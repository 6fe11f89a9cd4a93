"""Enrich license records with census tracts, demographics, economic indicators and owner data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    map_from_entries,
    struct,
    try_element_at,
    when,
    year,
)

from lapsecast.functions.arrays import evaluate_once
from lapsecast.functions.dates import days_between_or_zero
from lapsecast.functions.geo import COORDINATE_COLUMNS
from lapsecast.functions.text import code_text, join_name_parts
from lapsecast.operators.demographics import MEASURES, PERIOD_VINTAGES, period_of
from lapsecast.operators.joins import (
    deduplicated_lookup_join,
    first_per_key,
    lookup_join,
    require_unique,
    salted_lookup_join,
)
from lapsecast.operators.records import (
    RECORD_KEY,
    SITE,
    filter_dated,
    deduplicate_records,
    is_granted_renewal,
    service_area,
    with_dates,
)
from lapsecast.operators.tracts import POINT_TRACT
from lapsecast.operators.transforms import fill_with_mean, fill_with_values
from lapsecast.sources.workspace import materialize

GOVERNMENT_MEASURES = (*MEASURES, "metro_gdp", "u3_ann_avg")
SITE_YEAR_ATTRIBUTES = ("which_ssa", "in_ssa", "num_renewals")

OWNER_NAME_PARTS = (
    "owner_first_name",
    "owner_middle_initial",
    "owner_last_name",
    "legal_entity_owner",
)
# Placeholder values that the source data uses for a missing owner name.
OWNER_PLACEHOLDERS = ("Business Owner", "")


def count_by_owner(owners: DataFrame) -> DataFrame:
    """Return one row per account and named owner, with the row and account counts for that owner name."""
    named_owners = owners.withColumn("full_name", join_name_parts(OWNER_NAME_PARTS))
    account_owners = materialize(
        named_owners.groupBy("account_number", "full_name").agg(
            count("*").alias("owner_rows")
        )
    )
    account_owners = account_owners.where(~col("full_name").isin(*OWNER_PLACEHOLDERS))
    owner_counts = account_owners.groupBy("full_name").agg(
        F.sum("owner_rows").alias("num_businesses"), count("*").alias("num_accounts")
    )
    return salted_lookup_join(
        account_owners, owner_counts, ["full_name"], ["account_number"], "inner"
    )


def build_record_attributes(records: DataFrame, owners: DataFrame) -> DataFrame:
    """Compute issue delay, service area, renewal count and owner business count for records with a named owner."""
    license_site_keys = ["license_number", "site_number"]
    granted_renewals = deduplicate_records(
        records.where(is_granted_renewal()), *license_site_keys
    )
    renewal_counts = granted_renewals.groupBy(*license_site_keys).agg(
        count("*").alias("num_renewals")
    )
    business_counts = (
        count_by_owner(owners)
        .groupBy("account_number")
        .agg(F.max("num_businesses").alias("owner_businesses"))
    )
    df = records.select(
        *RECORD_KEY,
        "license_number",
        *SITE,
        "issue_year",
        days_between_or_zero("approved", "issued").alias("days_to_issue"),
        service_area().alias("which_ssa"),
    )
    df = df.withColumn("in_ssa", (col("which_ssa") > 0).cast("int"))
    df = deduplicated_lookup_join(
        df, renewal_counts.dropna(), license_site_keys, like=records
    ).fillna({"num_renewals": 0})
    return salted_lookup_join(
        df, business_counts, ["account_number"], RECORD_KEY, "inner", like=records
    ).drop("license_number")


def record_tracts(records: DataFrame, points: DataFrame) -> DataFrame:
    """Join records to a ``point_tracts`` table, keeping those that match a tract in both vintages."""
    df = records.select(
        *RECORD_KEY, "license_number", *SITE, "issued", *COORDINATE_COLUMNS
    ).dropna(subset=list(COORDINATE_COLUMNS))
    return deduplicated_lookup_join(
        df, points.dropna(), COORDINATE_COLUMNS, how="inner", like=records
    ).drop(*COORDINATE_COLUMNS)


def government_data(
    license_tracts: DataFrame, demographics: DataFrame, macro: DataFrame
) -> DataFrame:
    """Return the demographics and economic indicators for each license, site and issue year.

    The year determines the period, and the period determines which vintage's geoid to use, so one equi-join
    covers all periods. Records without a match in both lookup tables are dropped.
    """
    geoids = (
        when(col("year_range") == period, col(f"geoid_{vintage}"))
        for period, vintage in PERIOD_VINTAGES.items()
    )
    df = (
        license_tracts.withColumn("issue_year", year("issued"))
        .withColumn("year_range", period_of(col("issue_year")))
        .withColumn("geoid", coalesce(*geoids))
    )
    df = salted_lookup_join(
        df, demographics, ["geoid", "year_range"], RECORD_KEY, "inner"
    )
    df = lookup_join(
        df,
        macro.withColumnRenamed("calendar_year", "issue_year"),
        ["issue_year"],
        "inner",
    )
    group_cols = [
        "license_number",
        *SITE,
        "issue_year",
        "geoid_2010",
        *GOVERNMENT_MEASURES,
    ]
    deduplicated_df = df.groupBy(*group_cols).agg(
        F.min("license_id").alias("first_license_id")
    )
    return deduplicated_df.select("first_license_id", *group_cols)


def join_sources(
    licenses: DataFrame, points: DataFrame, government: DataFrame, attributes: DataFrame
) -> DataFrame:
    """Join each dated record to its tract and to the first government data and attributes for its site and year.

    To prevent join fan-out, the job fails if a source has duplicate rows for a site and year.
    """
    join_keys = [*SITE, "issue_year"]
    government = government.withColumn(
        "figures", struct("geoid_2010", *GOVERNMENT_MEASURES)
    )
    government = first_per_key(
        government, join_keys, "first_license_id", ["figures"]
    ).select(*join_keys, "figures.*")
    attributes = first_per_key(
        attributes, join_keys, "license_id", SITE_YEAR_ATTRIBUTES
    )
    site_years = require_unique(government, join_keys, "the government data").join(
        require_unique(attributes, join_keys, "the attribute table"), join_keys, "full"
    )
    tract_lookup = points.select(
        *COORDINATE_COLUMNS, col("geoid_2010").alias(POINT_TRACT)
    )
    value_cols = site_years.drop(*join_keys).columns
    values_by_year = map_from_entries(
        collect_list(struct("issue_year", struct(*value_cols)))
    ).alias("_years")
    sites = site_years.dropna(subset=join_keys).groupBy(*SITE).agg(values_by_year)
    # Pre-join the sources per site and point so the records need only one shuffle, which also deduplicates them.
    site_points = salted_lookup_join(
        licenses.select(*SITE, *COORDINATE_COLUMNS).distinct(),
        tract_lookup,
        COORDINATE_COLUMNS,
        SITE,
        like=licenses,
    )
    # A site has one row per point here regardless of its record count, so a plain join can reuse the maps' partitioning.
    site_points = site_points.join(sites, list(SITE), "left")
    records = filter_dated(
        with_dates(
            deduplicated_lookup_join(
                licenses, site_points, [*SITE, *COORDINATE_COLUMNS], RECORD_KEY
            )
        )
    )
    records = records.withColumn(
        "_year", evaluate_once(try_element_at("_years", "issue_year"))
    )
    return records.select(
        *RECORD_KEY,
        *with_dates(licenses).drop(*RECORD_KEY).columns,
        POINT_TRACT,
        "_year.*",
    )


def clean_joined_records(joined_df: DataFrame) -> DataFrame:
    """Clean records for modelling: parse dates, normalize ZIP codes and impute missing attributes.

    Measures are imputed with their mean over all records, and service areas with 0. Absent columns are
    skipped, so this also works on a raw license extract.
    """
    df = joined_df if "issued" in joined_df.columns else with_dates(joined_df)
    if mean_imputed_cols := [
        column
        for column in (*GOVERNMENT_MEASURES, "num_renewals")
        if column in joined_df.columns
    ]:
        df = fill_with_mean(df, mean_imputed_cols)
    df = fill_with_values(
        df,
        {
            column: 0
            for column in ("which_ssa", "in_ssa")
            if column in joined_df.columns
        },
    )
    return df.withColumn("zip_code", code_text("zip_code"))
