"""Feature preprocessing: imputation, scaling, encoding and binning."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lapsecast.functions.numbers import finite, row_sum
from lapsecast.operators.records import RECORD_KEY, deduplicate_records
from lapsecast.operators.splits import SET_KEY, Split, assign_splits, build_year_splits
from lapsecast.operators.transforms import (
    bin_by_width,
    bin_by_count,
    binarize,
    ordinal_encode,
    fill_with_mean,
    fill_with_median,
    fill_with_values,
    hash_text,
    rescale,
)
from lapsecast.sources.schemas import SAVED_FEATURE_COLUMNS
from lapsecast.sources.tables import load_table

YEAR_SPLITS = tuple(build_year_splits(range(2008, 2014)))


def _load_saved_feature_sets(
    spark: SparkSession, data_dir: str, splits: Sequence[Split], columns: Sequence[str]
) -> DataFrame:
    sets_df = assign_splits(
        load_table(spark, data_dir, "saved_features"), "panel_year", splits
    )
    return sets_df.select(*SET_KEY, "row_id", *columns)


def split_mean_imputation(
    spark: SparkSession, data_dir: str, splits: Sequence[Split] = YEAR_SPLITS
) -> DataFrame:
    """Impute missing features with the mean, computed separately for each split's train and test set."""
    sets_df = _load_saved_feature_sets(spark, data_dir, splits, SAVED_FEATURE_COLUMNS)
    return fill_with_mean(sets_df, SAVED_FEATURE_COLUMNS, by=SET_KEY)


def split_scaling(
    spark: SparkSession,
    data_dir: str,
    splits: Sequence[Split] = YEAR_SPLITS,
    columns: Sequence[str] = ("medhhinc", "total_pop", "num_renewals"),
) -> DataFrame:
    """Compute max-scaled features and z-scores within each train and test set."""
    return rescale(
        _load_saved_feature_sets(spark, data_dir, splits, columns), columns, by=SET_KEY
    ).drop(*columns)


def median_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing features with the exact column median and count the missing values per row."""
    missing_count = row_sum(
        finite(column).isNull().cast("int") for column in SAVED_FEATURE_COLUMNS
    ).alias("missing_count")
    features_df = load_table(spark, data_dir, "saved_features").select(
        "row_id", *SAVED_FEATURE_COLUMNS, missing_count
    )
    return fill_with_median(features_df, SAVED_FEATURE_COLUMNS)


def feature_bins(
    spark: SparkSession, data_dir: str, income_step: float = 10_000, pop_bins: int = 10
) -> DataFrame:
    """Discretize income into fixed-width bins and population into a fixed number of equal-width bins."""
    binned_df = bin_by_width(
        load_table(spark, data_dir, "saved_features"),
        "medhhinc",
        income_step,
        "income_bin",
    )
    return bin_by_count(binned_df, "total_pop", pop_bins, "pop_bin").select(
        "row_id", "income_bin", "pop_bin"
    )


def category_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinal-encode license categories in sorted order, add a renewal flag, and fill null service areas with 0."""
    licenses_df = load_table(spark, data_dir, "licenses")
    code_columns = {
        "license_description": "description_code",
        "city": "city_code",
        "legal_name": "name_code",
    }
    records_df = fill_with_values(
        binarize(licenses_df, "application_type", "RENEW", "is_renewal"), {"ssa": 0}
    )
    records_df = deduplicate_records(
        records_df, *code_columns, "is_renewal", col("ssa").alias("ssa_clean")
    )
    encoded_df = ordinal_encode(
        records_df, code_columns, RECORD_KEY, learn_from=licenses_df
    )
    return encoded_df.select(
        *RECORD_KEY, *code_columns.values(), "is_renewal", "ssa_clean"
    )


def hashed_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each record's business name as a deterministic hash, which requires no vocabulary."""
    return hash_text(
        deduplicate_records(load_table(spark, data_dir, "licenses"), "legal_name"),
        "legal_name",
        "name_hash",
    )
