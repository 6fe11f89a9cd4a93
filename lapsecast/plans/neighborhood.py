"""Neighborhood nonrenewal features and aggregates for the maps."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, log1p

from lapsecast.functions.geo import COORDINATE_COLUMNS
from lapsecast.operators.neighborhood import (
    KM_PER_MILE,
    TRACT_COUNT,
    ZIP_COUNT,
    AreaCountFeature,
    build_area_year_grid,
    count_earlier_nonrenewals_in_radius,
    hotspots,
    outcome_counts,
    count_outcomes_in_radius,
)
from lapsecast.operators.panel import (
    PANEL_KEY,
    expand_years,
    build_labelled_panel,
    nonrenewals,
    filter_known_outcomes,
)
from lapsecast.operators.records import SITE
from lapsecast.operators.risk import fill_missing_tracts, rank_tracts
from lapsecast.operators.tracts import TractLocator, get_land_tracts
from lapsecast.plans.panel import load_observed_sites
from lapsecast.session import run_in_parallel
from lapsecast.sources.tables import load_table
from lapsecast.sources.workspace import materialize


def load_sites_with_tracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the observed sites with the 2010 tract of their latest location as ``geoid``."""
    shapes = load_table(spark, data_dir, "tract_shapes")
    locator, sites = run_in_parallel(
        spark,
        [
            lambda: TractLocator(shapes, [2010]),
            lambda: load_observed_sites(spark, data_dir, COORDINATE_COLUMNS),
        ],
    )
    return materialize(
        locator.place(sites, SITE)
        .withColumnRenamed("geoid_2010", "geoid")
        .drop(*COORDINATE_COLUMNS)
    )


def _build_panel_with_counts(feature: AreaCountFeature, sites: DataFrame) -> DataFrame:
    sites = filter_known_outcomes(sites)
    return expand_years(feature.attach(sites, nonrenewals(sites)))


def nonrenewals_in_tract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count same-year nonrenewals in each business-year's census tract, including its own."""
    feature = replace(TRACT_COUNT, area="geoid")
    panel = _build_panel_with_counts(feature, load_sites_with_tracts(spark, data_dir))
    return panel.select(*PANEL_KEY, col("geoid").alias("geoid_2010"), feature.value())


def nonrenewals_in_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count same-year nonrenewals in each business-year's ZIP code, both including and excluding its own."""
    count_excluding_self = (
        replace(ZIP_COUNT, exclude_self=True).value().alias("num_others_not_renewed")
    )
    panel = _build_panel_with_counts(
        ZIP_COUNT, load_observed_sites(spark, data_dir, ["zip_code"])
    )
    return panel.select(*PANEL_KEY, "zip_code", ZIP_COUNT.value(), count_excluding_self)


def nonrenewals_within_radius(
    spark: SparkSession, data_dir: str, radius_km: float = 1.0
) -> DataFrame:
    """Count same-year nonrenewals and renewals within ``radius_km`` of each business-year."""
    return count_outcomes_in_radius(
        build_labelled_panel(load_observed_sites(spark, data_dir, COORDINATE_COLUMNS)),
        radius_km,
    )


def prior_nonrenewals_nearby(
    spark: SparkSession, data_dir: str, radius_km: float = KM_PER_MILE
) -> DataFrame:
    """Count nearby nonrenewals in the previous year and the previous two years, avoiding label leakage."""
    return count_earlier_nonrenewals_in_radius(
        build_labelled_panel(load_observed_sites(spark, data_dir, COORDINATE_COLUMNS)),
        radius_km,
    )


def nonrenewal_hotspots(
    spark: SparkSession, data_dir: str, link_km: float = 0.2
) -> DataFrame:
    """Cluster each year's nonrenewals into connected components by distance, ignoring tract boundaries."""
    return hotspots(
        nonrenewals(
            filter_known_outcomes(
                load_observed_sites(spark, data_dir, COORDINATE_COLUMNS)
            )
        ),
        link_km,
    )


def ward_year_nonrenewals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count businesses and nonrenewals for every ward and year, with lagged counts for the previous two years."""
    return build_area_year_grid(
        build_labelled_panel(load_observed_sites(spark, data_dir, ["ward"])), "ward"
    )


def tract_nonrenewal_map(
    spark: SparkSession, data_dir: str, year: int = 2016
) -> DataFrame:
    """Rank all land tracts by observed nonrenewals in ``year``, with business counts and log-scaled nonrenewals."""
    panel = build_labelled_panel(load_sites_with_tracts(spark, data_dir)).where(
        col("panel_year") == year
    )
    tracts = get_land_tracts(load_table(spark, data_dir, "tract_shapes"))
    counts = fill_missing_tracts(panel.groupBy("geoid").agg(*outcome_counts()), tracts)
    return rank_tracts(
        counts.withColumn("log_nonrenewals", log1p("nonrenewals")), "nonrenewals"
    )
