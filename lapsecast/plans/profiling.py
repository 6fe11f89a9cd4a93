"""Data profiling for the saved training set."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lapsecast.operators.profiling import (
    correlations,
    estimate_quantiles,
    compute_histograms,
    find_outliers,
    summarize,
)
from lapsecast.sources.outputs import resolve_output_dir, write_output
from lapsecast.sources.schemas import LABEL, SAVED_FEATURE_COLUMNS
from lapsecast.sources.tables import load_table

NUMERIC_COLUMNS = (*SAVED_FEATURE_COLUMNS, "panel_year", LABEL)


def feature_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the count, mean, standard deviation, min, max and exact quartiles of each numeric column to CSV."""
    summary_df = summarize(
        load_table(spark, data_dir, "saved_features"), NUMERIC_COLUMNS
    )
    return write_output(
        summary_df, f"{resolve_output_dir(spark, output_dir)}/feature_summary", csv=True
    )


def feature_correlations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write pairwise correlations of the numeric columns to CSV, using rows where both values are present."""
    correlations_df = correlations(
        load_table(spark, data_dir, "saved_features"), NUMERIC_COLUMNS
    )
    return write_output(
        correlations_df,
        f"{resolve_output_dir(spark, output_dir)}/feature_correlations",
        csv=True,
    )


def feature_histograms(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Compute an equal-width histogram over each feature's range for the distribution plots."""
    return compute_histograms(
        load_table(spark, data_dir, "saved_features"), SAVED_FEATURE_COLUMNS, bins
    )


def feature_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feature values more than 1.5 * IQR below the first quartile or above the third."""
    return find_outliers(
        load_table(spark, data_dir, "saved_features"), SAVED_FEATURE_COLUMNS, ["row_id"]
    )


def approx_feature_quantiles(
    spark: SparkSession, data_dir: str, percents: Sequence[int] = (1, 25, 50, 75, 99)
) -> DataFrame:
    """Compute approximate quantiles per feature and year in a single pass, to show drift."""
    features_df = load_table(spark, data_dir, "saved_features")
    return estimate_quantiles(
        features_df, SAVED_FEATURE_COLUMNS, percents, by=["panel_year"]
    )
