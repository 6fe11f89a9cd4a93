"""Estimate survival curves from observed and right-censored durations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, exp, log1p, when


def kaplan_meier(
    subjects: DataFrame, by: Sequence[str], duration_col: str, event_col: str
) -> DataFrame:
    """Compute ``at_risk``, ``closed`` and ``censored`` counts and Kaplan-Meier ``survival`` per group and duration.

    A censored subject is at risk up to and including its own duration. Subjects are pre-aggregated, so a group's
    window holds one row per distinct duration regardless of group size; durations should be whole days or coarser.
    """
    closed, censored, at_risk = map(col, ("closed", "censored", "at_risk"))
    aggregates = count_if(event_col).alias("closed"), count_if(~col(event_col)).alias(
        "censored"
    )
    window = Window.partitionBy(*by)
    counts = subjects.groupBy(*by, duration_col).agg(*aggregates)
    counts = counts.withColumn(
        "at_risk", F.sum(closed + censored).over(window.orderBy(desc(duration_col)))
    )
    # The logarithm is undefined when all at-risk subjects close, which can only happen at the last duration.
    cumulative_product = exp(
        F.sum(log1p(-closed / at_risk)).over(window.orderBy(duration_col))
    )
    survival = when(closed < at_risk, cumulative_product).otherwise(0.0)
    return counts.select(
        *by, duration_col, at_risk, closed, censored, survival.alias("survival")
    )
