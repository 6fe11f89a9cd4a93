"""Tract demographics from census files covering four periods, and annual economic series."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_or, coalesce, col, count, lit, when

from lapsecast.functions.census import (
    census_number,
    census_total,
    geoid_from_index,
    variable_range,
)
from lapsecast.functions.numbers import finite, percent
from lapsecast.operators.joins import union_by_name

MEASURES = ("total_pop", "medhhinc", "share_ba", "a35to64_share")

# Census periods in chronological order, mapped to their tract vintage.
PERIOD_VINTAGES = {"2002-04": 2000, "2005-09": 2000, "2010-14": 2010, "2013-17": 2010}

# Census variables that together cover the population aged 35 to 64, for each source schema.
SUBJECT_AGE_BANDS = {
    "2010-14": variable_range("s0101_c01_{:03}e", 9, 14),
    "2013-17": variable_range("s0101_c02_{:03}e", 9, 14),
}
SHEET_AGE_BANDS = variable_range("hc01_est_vc{}", 11, 15)
DECENNIAL_AGE_BANDS = [
    *variable_range("p008{:03}", 28, 34),
    *variable_range("p008{:03}", 67, 73),
]


def parse_year_range(year_range: str) -> range:
    """Parse a string such as ``2010-14`` or ``1998-02`` into a range of years, including both ends."""
    start_year, end_suffix = map(int, year_range.split("-"))
    return range(start_year, start_year + (end_suffix - start_year) % 100 + 1)


def period_of(year: Column, periods: Iterable[str] = tuple(PERIOD_VINTAGES)) -> Column:
    """Return the period containing ``year``. If periods overlap, the first listed takes precedence."""
    return coalesce(
        *(when(year.isin(*parse_year_range(period)), period) for period in periods)
    )


def sheet_shares(
    sheets: DataFrame, age_bands: Iterable[str] = tuple(SHEET_AGE_BANDS)
) -> DataFrame:
    """Return the degree and age shares of tracts present in both downloaded sheets, skipping header rows.

    The default bands exclude ``hc01_est_vc10`` for consistency with the existing 2005-09 series.
    """
    is_age = col("sheet") == "age"
    is_education = col("sheet") == "education"
    return (
        sheets.where(col("geo_id2").rlike(r"^[0-9]{11}\z"))
        .groupBy(col("geo_id2").alias("geoid"))
        .agg(
            F.max(when(is_education, census_number("hc01_est_vc12"))).alias("share_ba"),
            F.max(when(is_age, census_total(age_bands))).alias("a35to64_share"),
            (bool_or(is_age) & bool_or(is_education)).alias("in_both"),
        )
        .where("in_both")
        .drop("in_both")
    )


def union_demographic_sources(
    detail: DataFrame, subject: DataFrame, sheets: DataFrame, decennial: DataFrame
) -> DataFrame:
    """Union all sources into a common schema, with nulls for missing measures. ``geoid`` may be null."""
    geoid = geoid_from_index("geo_index").alias("geoid")
    period = col("year_range")
    age_share = coalesce(
        *(
            when(period == name, census_total(bands))
            for name, bands in SUBJECT_AGE_BANDS.items()
        )
    )
    return union_by_name(
        [
            detail.where(period.isin("2005-09", *SUBJECT_AGE_BANDS)).select(
                geoid,
                period,
                census_number("b01001_001e").alias("total_pop"),
                census_number("b19013_001e").alias("medhhinc"),
            ),
            subject.where(period.isin(*SUBJECT_AGE_BANDS)).select(
                geoid,
                period,
                census_number("s1501_c02_015e").alias("share_ba"),
                age_share.alias("a35to64_share"),
            ),
            sheet_shares(sheets).withColumn("year_range", lit("2005-09")),
            decennial.select(
                geoid,
                lit("2002-04").alias("year_range"),
                census_number("p008001").alias("total_pop"),
                census_number("p053001").alias("medhhinc"),
                percent(
                    census_total(["p037015", "p037032"]), census_number("p037001")
                ).alias("share_ba"),
                percent(
                    census_total(DECENNIAL_AGE_BANDS), census_number("p008001")
                ).alias("a35to64_share"),
            ),
        ]
    )


def merge_demographics(df: DataFrame) -> DataFrame:
    """Return one row per geoid and period with the maximum of each measure.

    This single aggregation replaces both deduplication and full outer joins across all sources.
    """
    merged_df = df.groupBy("geoid", "year_range").agg(
        *(F.max(name).alias(name) for name in MEASURES)
    )
    return merged_df.dropna(subset="geoid")


def get_tract_incomes(detail: DataFrame, period: str) -> DataFrame:
    """Return each tract's median household income (``medhhinc``) for ``period``, dropping nulls."""
    by_tract = detail.where(col("year_range") == period).groupBy(
        geoid_from_index("geo_index").alias("geoid")
    )
    return by_tract.agg(F.max(census_number("b19013_001e")).alias("medhhinc")).dropna()


def macro_series(unemployment: DataFrame, metro_gdp: DataFrame) -> DataFrame:
    """Return the mean unemployment rate and metro GDP for each year present in both series."""
    rate = finite("u3_rate")
    annual_unemployment = unemployment.groupBy(
        F.year("month_start").alias("calendar_year")
    ).agg(count(rate).cast("int").alias("months"), avg(rate).alias("u3_ann_avg"))
    annual_gdp = metro_gdp.select(
        col("time_period").alias("calendar_year"),
        finite("data_value").alias("metro_gdp"),
    )
    return annual_unemployment.join(annual_gdp, "calendar_year")
