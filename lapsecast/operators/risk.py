"""Rank business sites by risk score and aggregate risk by census tract."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc

from lapsecast.functions.numbers import is_finite
from lapsecast.operators.joins import lookup_join
from lapsecast.operators.metrics import rank_by_score
from lapsecast.operators.ranking import with_rank
from lapsecast.operators.records import SITE


def rank_sites(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per group and site with its highest finite score, ``risk_rank`` and ``group_rows``."""
    sites = (
        scores.where(is_finite("score"))
        .groupBy(*by, *SITE)
        .agg(F.max("score").alias("score"))
    )
    return rank_by_score(sites, by, SITE, "risk_rank")


def aggregate_by_tract(
    sites: DataFrame, site_tracts: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the site count, score sum and ``is_flagged`` count per group and ``geoid``."""
    sites_with_tract = lookup_join(
        sites, site_tracts.select(*SITE, "geoid").dropna(), SITE, "inner"
    )
    return sites_with_tract.groupBy(*by, "geoid").agg(
        count("*").alias("sites"),
        F.sum("score").alias("score_sum"),
        count_if("is_flagged").alias("predicted_failures"),
    )


def fill_missing_tracts(metrics: DataFrame, tracts: DataFrame) -> DataFrame:
    """Return one row per tract, as required for map rendering, with missing metrics filled with zero."""
    return tracts.join(metrics, "geoid", "left").fillna(0)


def rank_tracts(
    metrics: DataFrame, metric_col: str, by: Sequence[str] = (), top: int | None = None
) -> DataFrame:
    """Add ``tract_rank`` by ``metric_col`` descending. If ``top`` is given, flag that many with ``is_top``."""
    ranked = with_rank(metrics, by, [desc(metric_col), "geoid"], "tract_rank").drop(
        "group_rows"
    )
    return (
        ranked if top is None else ranked.withColumn("is_top", col("tract_rank") <= top)
    )
