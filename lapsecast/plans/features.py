"""Feature tables for model training and scoring."""

import json
from datetime import date
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, expr, from_json, lit

from lapsecast.config import RunConfig, load_config
from lapsecast.operators.dummies import (
    indicator_column_names,
    index_vocabulary,
    one_hot_encode,
    expand_indicators,
)
from lapsecast.operators.enrichment import clean_joined_records
from lapsecast.operators.features import DUMMY_COLUMNS
from lapsecast.operators.joins import union_by_name
from lapsecast.operators.panel import PANEL_KEY
from lapsecast.operators.records import load_records
from lapsecast.operators.splits import SET_KEY, TEST, TRAIN, Span, Split
from lapsecast.operators.transforms import is_complete
from lapsecast.plans.assembly import assemble_for_modelling
from lapsecast.plans.panel import FIRST_FULL_YEAR, build_split_panels
from lapsecast.sources.outputs import resolve_output_dir, read_output, write_output
from lapsecast.sources.workspace import leaves_no_tables

LATEST_SPLIT = Split(
    "latest",
    Span(FIRST_FULL_YEAR, date(2015, 12, 31)),
    Span(FIRST_FULL_YEAR, date(2017, 12, 31)),
)


@leaves_no_tables
def business_year_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: RunConfig | str = "stump",
) -> DataFrame:
    """Write the labelled training table: area counts, activity flags, location dummies and prior-year attributes."""
    config = load_config(config)
    features = config.feature_builder().training_table(
        clean_joined_records(assemble_for_modelling(spark, data_dir, config))
    )
    return write_output(
        features, f"{resolve_output_dir(spark, output_dir)}/business_year_features"
    )


@leaves_no_tables
def split_feature_sets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: RunConfig | str = "stump",
) -> DataFrame:
    """Write the train and test features of all configured splits, one partition per set."""
    config = load_config(config)
    joined = assemble_for_modelling(spark, data_dir, config)
    feature_sets = config.feature_builder().split_sets(
        clean_joined_records(joined), config.splits
    )
    feature_sets = feature_sets.withColumn(
        "is_complete", is_complete(feature_sets, feature_sets.columns)
    )
    return write_output(
        feature_sets,
        f"{resolve_output_dir(spark, output_dir)}/feature_sets",
        partition_by=SET_KEY,
    )


def scoring_features(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig | str = "stump",
    year: int = 2018,
) -> DataFrame:
    """Build unlabelled features for all businesses in a year, aligned with the first configured split's train set."""
    config = load_config(config)
    records = clean_joined_records(assemble_for_modelling(spark, data_dir, config))
    return config.feature_builder().scoring_table(
        records, year, trained_on=config.splits[0].train
    )


def balanced_dummies(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    split: Split = LATEST_SPLIT,
) -> DataFrame:
    """One-hot encode a split's train and test locations using the training vocabulary, and save that vocabulary."""
    panels = build_split_panels(load_records(spark, data_dir), split, DUMMY_COLUMNS)
    is_train = col("set_role") == TRAIN
    vocabulary = index_vocabulary(panels.where(is_train), DUMMY_COLUMNS)
    vocabulary = write_output(
        vocabulary, f"{resolve_output_dir(spark, output_dir)}/vocabulary"
    )
    test_year = panels.where(~is_train).agg(F.max("panel_year")).scalar()
    split_rows = panels.where(is_train | (col("panel_year") == test_year))
    return one_hot_encode(split_rows, vocabulary, DUMMY_COLUMNS).select(
        "set_role", *PANEL_KEY, "width", "hot"
    )


@leaves_no_tables
def wide_location_dummies(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    split: Split = LATEST_SPLIT,
) -> DataFrame:
    """Write :func:`balanced_dummies` as ``wide_train`` and ``wide_test``, with a column per value seen in training.

    Returns the union of both tables, read back and collapsed to a fixed schema: ``cells`` concatenates the
    indicator values into a string, and ``ones`` lists the names of the indicators set to 1.
    """
    output_path = resolve_output_dir(spark, output_dir)
    encoded = balanced_dummies(spark, data_dir, output_path, split)
    indicator_names = indicator_column_names(
        read_output(spark, f"{output_path}/vocabulary")
    )
    tables = {
        role: write_output(
            expand_indicators(
                encoded.where(col("set_role") == role), PANEL_KEY, indicator_names
            ),
            f"{output_path}/wide_{role}",
        )
        for role in (TRAIN, TEST)
    }
    if tables[TRAIN].columns != tables[TEST].columns:
        raise ValueError("the wide train and test tables differ in their columns")

    stored_names = tables[TRAIN].columns[len(PANEL_KEY) :]
    flags = (
        expr(f"array({', '.join(f'`{name}`' for name in stored_names)})")
        .cast("array<int>")
        .alias("flags")
    )
    decoded_names = from_json(
        lit(json.dumps([*map(unquote, stored_names)])), "array<string>"
    )
    combined = union_by_name(
        table.select(lit(role).alias("set_role"), *PANEL_KEY, flags)
        for role, table in tables.items()
    )
    active_names = F.filter(
        decoded_names, lambda _, index: col("flags")[index] == 1
    ).alias("ones")
    return combined.select(
        "set_role", *PANEL_KEY, array_join("flags", "").alias("cells"), active_names
    )
