"""Bias audits that compare a model's flag and error rates across bands of businesses.

Input rows must have ``is_flagged`` and ``outcome`` columns. Each group has only a few bands, so the window
functions here run over only a few aggregated rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide, when

from lapsecast.functions.numbers import bucketize
from lapsecast.operators.joins import join_group_summary
from lapsecast.operators.metrics import confusion_counts
from lapsecast.operators.quantiles import QUARTILES, exact_quantiles


def with_quartile_band(
    rows: DataFrame,
    column: str,
    by: Sequence[str] = (),
    band: str = "band",
    quartiles: DataFrame | None = None,
) -> DataFrame:
    """Bucket ``column`` into bands 1 to 4 using the exact quartiles of each group. Equal values share a band.

    Pass ``quartiles`` to reuse precomputed values.
    """
    quartiles = exact_quantiles(rows, column, by) if quartiles is None else quartiles
    return (
        join_group_summary(rows, quartiles, by)
        .withColumn(band, bucketize(column, QUARTILES))
        .drop(*QUARTILES)
    )


def count_by_band(
    rows: DataFrame, by: Sequence[str], band: str, *extra_aggs: Column
) -> DataFrame:
    """Compute ``group_size``, confusion matrix counts and any ``extra_aggs`` per group and band."""
    return rows.groupBy(*by, band).agg(
        count("*").alias("group_size"),
        *confusion_counts(col("is_flagged")),
        *extra_aggs,
    )


def crosstab(rows: DataFrame, by: Sequence[str], band: str = "band") -> DataFrame:
    """Return the :func:`count_by_band` counts with derived rates. A rate is null if its denominator is zero."""
    tp, fp, tn, fn, size = map(col, ("tp", "fp", "tn", "fn", "group_size"))
    rates = {
        "tpr": (tp, tp + fn),
        "fnr": (fn, tp + fn),
        "tnr": (tn, tn + fp),
        "fpr": (fp, tn + fp),
        "precision": (tp, tp + fp),
        "fdr": (fp, tp + fp),
        "npv": (tn, tn + fn),
        "omission_rate": (fn, tn + fn),
        "pprev": (tp + fp, size),
        "prevalence": (tp + fn, size),
        "ppr": (tp + fp, F.sum(tp + fp).over(Window.partitionBy(*by))),
    }
    return count_by_band(rows, by, band).withColumns(
        {name: try_divide(*terms) for name, terms in rates.items()}
    )


def with_disparities(
    band_metrics: DataFrame,
    by: Sequence[str],
    band: str,
    baseline: int,
    rates: Sequence[str],
) -> DataFrame:
    """Add ``<rate>_disparity`` columns to a crosstab: each rate divided by that of the group's baseline band."""

    def get_baseline_rate(rate: str) -> Column:
        return F.max(when(col(band) == baseline, col(rate))).over(
            Window.partitionBy(*by)
        )

    return band_metrics.withColumns(
        {
            f"{rate}_disparity": try_divide(rate, get_baseline_rate(rate))
            for rate in rates
        }
    )
