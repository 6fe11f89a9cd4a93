"""Renewal outcomes of neighboring businesses, aggregated by area, by radius and by hotspot."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    greatest,
    lit,
    struct,
    try_divide,
    try_element_at,
)

from lapsecast.functions.geo import COORDINATE_COLUMNS
from lapsecast.operators.joins import salted_lookup_join
from lapsecast.operators.panel import PANEL_KEY, by_year, value_for_panel_year
from lapsecast.operators.proximity import cluster_within_radius, sum_within_radius
from lapsecast.operators.records import SITE
from lapsecast.operators.tracts import POINT_TRACT
from lapsecast.sources.schemas import LABEL

KM_PER_MILE = 1.609344


def _is_nonrenewal() -> Column:
    return col(LABEL) == 1


def outcome_counts() -> list[Column]:
    """Return the ``businesses`` and ``nonrenewals`` count aggregates for a group of panel rows."""
    return [
        count("*").alias("businesses"),
        count_if(_is_nonrenewal()).alias("nonrenewals"),
    ]


@dataclass(frozen=True)
class AreaCountFeature:
    """A feature named ``output`` that counts nonrenewals in a panel row's ``area`` and year (0 if the area is null).

    By default the count includes the row's own label, which causes target leakage.
    ``exclude_self`` subtracts that label, and ``lag_years`` counts an earlier year instead.
    """

    area: str
    output: str
    exclude_self: bool = False
    lag_years: int = 0

    def attach(
        self, sites_df: DataFrame, nonrenewals_df: DataFrame, by: Sequence[str] = ()
    ) -> DataFrame:
        """Join each site to its area's yearly nonrenewal counts, before sites are expanded into panel years."""
        join_keys = [self.area, *by]
        year = (col("panel_year") + self.lag_years).alias("panel_year")
        counts_df = by_year(
            nonrenewals_df.groupBy(*join_keys, year).count(),
            join_keys,
            self.output,
            "count",
        )
        return salted_lookup_join(
            sites_df, counts_df, join_keys, SITE, like=nonrenewals_df
        )

    def value(self) -> Column:
        """Return the count for a panel row. Requires the column added by :meth:`attach`."""
        own_label = col(LABEL) if self.exclude_self and not self.lag_years else 0
        return coalesce(value_for_panel_year(self.output) - own_label, lit(0)).alias(
            self.output
        )


TRACT_COUNT = AreaCountFeature(POINT_TRACT, "num_not_renewed_geo")
ZIP_COUNT = AreaCountFeature("zip_code", "num_not_renewed_zip")


def count_outcomes_in_radius(
    panel_df: DataFrame, radius_km: float = 1.0, by: Sequence[str] = ()
) -> DataFrame:
    """Count same-year nonrenewals and renewals within the radius per panel key, including the row itself."""
    radius_suffix = f"{radius_km:g}km".replace(".", "_")
    weights = {
        f"num_not_renewed_{radius_suffix}": col(LABEL),
        f"num_renewed_{radius_suffix}": 1 - col(LABEL),
    }
    return sum_within_radius(
        panel_df.select(*by, *PANEL_KEY, *COORDINATE_COLUMNS),
        panel_df,
        radius_km,
        weights,
        [*by, "panel_year"],
    )


def count_earlier_nonrenewals_in_radius(
    panel_df: DataFrame, radius_km: float = KM_PER_MILE, by: Sequence[str] = ()
) -> DataFrame:
    """Count nonrenewals within the radius per panel key, for the previous year and the previous two years."""
    lagged_df = _lag_nonrenewals(panel_df, [1, 2])
    weights = {
        "failed_last_year": (col("_lag") == 1).cast("int"),
        "failed_past_two_years": lit(1),
    }
    return sum_within_radius(
        panel_df.select(*by, *PANEL_KEY, *COORDINATE_COLUMNS),
        lagged_df,
        radius_km,
        weights,
        [*by, "panel_year"],
    )


def count_other_nonrenewals_in_radius(
    panel_df: DataFrame, radius_km: float = 1.0, by: Sequence[str] = ()
) -> DataFrame:
    """Count nonrenewals within the radius per panel key, excluding the row's own label.

    ``others_nearby`` covers the same year and ``last_year_nearby`` the previous year.
    """
    weights = {"others_nearby": 1 - col("_lag"), "last_year_nearby": col("_lag")}
    points_df = panel_df.select(*by, *PANEL_KEY, LABEL, *COORDINATE_COLUMNS)
    counts_df = sum_within_radius(
        points_df,
        _lag_nonrenewals(panel_df, [0, 1]),
        radius_km,
        weights,
        [*by, "panel_year"],
    )
    return counts_df.withColumn(
        "others_nearby", greatest(col("others_nearby") - col(LABEL), lit(0))
    ).drop(LABEL)


def _lag_nonrenewals(panel_df: DataFrame, lags: list[int]) -> DataFrame:
    """Return one row per nonrenewal and ``_lag``, with ``panel_year`` shifted forward by the lag."""
    exploded_df = panel_df.where(_is_nonrenewal()).withColumn(
        "_lag", explode(lit(lags))
    )
    return exploded_df.withColumn("panel_year", col("panel_year") + col("_lag"))


def hotspots(nonrenewals_df: DataFrame, radius_km: float) -> DataFrame:
    """Assign each nonrenewal with coordinates to a hotspot.

    A hotspot is a connected component of same-year nonrenewals, linked when within ``radius_km`` of each other.
    """
    return cluster_within_radius(
        nonrenewals_df.select(*PANEL_KEY, *COORDINATE_COLUMNS),
        SITE,
        radius_km,
        by=["panel_year"],
    ).select(
        *PANEL_KEY,
        col("cluster.account_number").alias("hotspot_account"),
        col("cluster.site_number").alias("hotspot_site"),
        col("cluster_size").alias("hotspot_size"),
    )


def build_area_year_grid(panel_df: DataFrame, area_column: str) -> DataFrame:
    """Return zero-filled business and nonrenewal counts for every area and panel year, with trailing counts.

    Each area's counts are collected into one map, whose size is bounded by the number of calendar years.
    """
    counts_df = panel_df.groupBy(area_column, "panel_year").agg(
        struct(*outcome_counts()).alias("counts")
    )
    all_years = counts_df.agg(collect_set("panel_year")).scalar()

    def get_count(field: str, years_ago: int = 0) -> Column:
        return coalesce(
            try_element_at("by_year", col("panel_year") - years_ago)[field], lit(0)
        )

    return (
        by_year(
            counts_df.dropna(subset=area_column), [area_column], "by_year", "counts"
        )
        .withColumn("panel_year", explode(all_years))
        .select(
            area_column,
            "panel_year",
            get_count("businesses").alias("businesses"),
            get_count("nonrenewals").alias("nonrenewals"),
            try_divide(get_count("nonrenewals"), get_count("businesses")).alias(
                "share_not_renewed"
            ),
            get_count("nonrenewals", 1).alias("previous_year"),
            (get_count("nonrenewals", 1) + get_count("nonrenewals", 2)).alias(
                "past_two_years"
            ),
        )
    )
