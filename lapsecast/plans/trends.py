"""Trend analyses: survival of new businesses, tract population density, and risk change by service area."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    datediff,
    explode,
    greatest,
    lead,
    least,
    lit,
    when,
)

from lapsecast.functions.geo import parse_polygons
from lapsecast.functions.numbers import is_finite
from lapsecast.operators.joins import (
    first_per_key,
    lookup_join,
    salted_lookup_join,
    with_group_stats,
    join_group_summary,
)
from lapsecast.operators.overlaps import compute_intersection_areas
from lapsecast.operators.records import SITE, recency_struct, filter_dated, load_records
from lapsecast.operators.sites import summarize_sites
from lapsecast.operators.survival import kaplan_meier
from lapsecast.operators.tracts import WATER_TRACT_CODE, geoid
from lapsecast.plans.census import load_demographics
from lapsecast.plans.history import RUN_NUMBERS, latest_runs
from lapsecast.plans.panel import load_observed_records
from lapsecast.sources.tables import load_table
from lapsecast.sources.workspace import materialize

SQUARE_METERS_PER_SQUARE_MILE = 2589988.110336
# The tract vintage on which each census period is published.
PERIOD_VINTAGES = {"2002-04": 2000, "2005-09": 2000, "2010-14": 2010, "2013-17": 2010}
# Overlaps below this fraction of the source tract are slivers caused by boundary mismatches between vintages.
MIN_OVERLAP = 1e-6


def site_survival_curves(
    spark: SparkSession, data_dir: str, observed_on: date = date(2019, 1, 1)
) -> DataFrame:
    """Compute Kaplan-Meier survival curves for new businesses by age in days, grouped by first license type.

    A site is included if its first record is a new license issued before ``observed_on`` and at least one of its
    licenses has an expiry date. It is treated as closed if its last expiry precedes ``observed_on``; otherwise it
    is right-censored on that date.
    """
    first_record = F.min(
        recency_struct("application_type", "license_description")
    ).alias("first")
    sites = (
        filter_dated(load_records(spark, data_dir))
        .groupBy(*SITE)
        .agg(first_record, F.max("term_end").alias("last_expiry"))
    )
    is_new = (col("first.application_type") == "ISSUE") & (
        col("first.issued") < observed_on
    )
    lifespans = sites.where(is_new).select(
        "first.license_description",
        greatest(
            datediff(least("last_expiry", lit(observed_on)), "first.issued"), lit(0)
        ).alias("age_days"),
        (col("last_expiry") < observed_on).alias("has_closed"),
    )
    return kaplan_meier(
        lifespans.dropna(), ["license_description"], "age_days", "has_closed"
    )


def tract_crosswalk(tracts: DataFrame) -> DataFrame:
    """Compute the area-weighted ``share`` of each 2000 tract (``source``) in each 2010 tract (``target``)."""
    shapes = tracts.select(
        "vintage",
        col("geoid").alias("shape_id"),
        parse_polygons("geometry_json").alias("rings"),
    )
    overlaps = compute_intersection_areas(
        shapes.where(col("vintage") == 2000), shapes.where(col("vintage") == 2010)
    )
    overlaps = materialize(
        overlaps.where(col("area") >= MIN_OVERLAP * col("source_area"))
    )
    overlaps = with_group_stats(overlaps, ["source"], covered=F.sum("area"))
    return overlaps.select(
        "source", "target", (col("area") / col("covered")).alias("share")
    )


def tract_density_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute population and density per square mile of land for each 2010 land tract and census period.

    The population of each 2000 tract is fully apportioned using :func:`tract_crosswalk`. Population is null for
    tracts with neither a reported nor an apportioned value.
    """
    features = load_table(spark, data_dir, "tract_shapes").withColumn("geoid", geoid())
    tracts = first_per_key(
        features,
        ["vintage", "geoid"],
        "feature_id",
        ["tract_code", "land_area", "geometry_json"],
    )
    is_2010_land_tract = (col("vintage") == 2010) & (
        col("tract_code") != WATER_TRACT_CODE
    )
    tracts = tracts.where(is_2010_land_tract | (col("vintage") == 2000))
    # Geometry processing is CPU-heavy relative to its input size, so repartition to use all cores.
    tracts = materialize(
        tracts.repartition(spark.sparkContext.defaultParallelism, "geoid")
    )

    demographics = load_demographics(spark, data_dir).select(
        "geoid", "year_range", "total_pop"
    )
    is_2000_vintage = col("year_range").isin(
        [period for period, vintage in PERIOD_VINTAGES.items() if vintage == 2000]
    )
    crosswalked = demographics.where(is_2000_vintage).join(
        tract_crosswalk(tracts), col("geoid") == col("source")
    )
    population = demographics.where(~is_2000_vintage).union(
        crosswalked.select("target", "year_range", col("total_pop") * col("share"))
    )
    population = population.groupBy("geoid", "year_range").agg(
        F.sum("total_pop").alias("population")
    )

    land_sq_miles = col("land_area") / SQUARE_METERS_PER_SQUARE_MILE
    tract_periods = tracts.where(is_2010_land_tract).withColumn(
        "year_range", explode(lit(list(PERIOD_VINTAGES)))
    )
    density = when(land_sq_miles > 0, col("population") / land_sq_miles).alias(
        "density"
    )
    joined = tract_periods.join(population, ["geoid", "year_range"], "left")
    return joined.select(
        "geoid",
        "year_range",
        "population",
        land_sq_miles.alias("land_sq_miles"),
        density,
    )


def risk_change_by_service_area(
    spark: SparkSession,
    data_dir: str,
    name_pattern: str = "grid-{}",
    numbers: Iterable[int] = RUN_NUMBERS,
) -> DataFrame:
    """Aggregate per-site score changes between each model's consecutive splits, by special service area.

    Uses each site's maximum score from the latest runs matching ``name_pattern`` and ``numbers``. Sites outside
    all areas (``which_ssa`` 0) form the baseline; ``excess_change`` is an area's mean change minus the baseline's.
    """
    scores = load_table(spark, data_dir, "run_scores")
    selected_runs = latest_runs(
        scores.where(
            col("run_name").isin([name_pattern.format(number) for number in numbers])
        )
    )
    run_ids = materialize(selected_runs.select("run_id"))
    scores = salted_lookup_join(
        scores.where(is_finite("score")), run_ids, ["run_id"], SITE, "semi"
    )
    scores = materialize(
        scores.groupBy("model_name", "split_index", *SITE).agg(
            F.max("score").alias("score")
        )
    )

    split_keys = ["model_name", "split_index"]
    split_pair_keys = ["model_name", "from_split", "to_split"]
    next_split = lead("split_index").over(
        Window.partitionBy("model_name").orderBy("split_index")
    )
    split_pairs = (
        scores.select(*split_keys).distinct().withColumn("to_split", next_split)
    )
    scores_before = join_group_summary(scores, split_pairs, split_keys)
    scores_before = scores_before.withColumnsRenamed(
        {"split_index": "from_split", "score": "before"}
    )
    scores_after = scores.withColumnsRenamed(
        {"split_index": "to_split", "score": "after"}
    )
    site_areas = (
        summarize_sites(load_observed_records(spark, data_dir), ["which_ssa"])
        .select(*SITE, "which_ssa")
        .dropna()
    )
    paired_scores = lookup_join(
        scores_before.join(scores_after, ["model_name", "to_split", *SITE]),
        site_areas,
        SITE,
        "inner",
    )
    changes = paired_scores.groupBy(*split_pair_keys, "which_ssa").agg(
        count("*").alias("sites"),
        count_if(col("after") > col("before")).alias("worsened"),
        avg("before").alias("mean_before"),
        avg(col("after") - col("before")).alias("mean_change"),
    )
    baseline_change = F.max(when(col("which_ssa") == 0, col("mean_change")))
    with_baseline = with_group_stats(
        materialize(changes), split_pair_keys, outside=baseline_change
    )
    return with_baseline.withColumn(
        "excess_change", col("mean_change") - col("outside")
    ).drop("outside")
