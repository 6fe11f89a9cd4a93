"""Train/test splitting of records and feature rows."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline_outer,
    lit,
    struct,
    when,
)

from lapsecast.config import parse_splits, read_settings
from lapsecast.operators.records import SITE, filter_dated, load_records, with_dates
from lapsecast.operators.splits import (
    SplitSet,
    hold_out_from_date,
    hold_out_random,
    hold_out_recent,
    get_split_sets,
)
from lapsecast.sources.outputs import resolve_output_dir
from lapsecast.sources.schemas import LABEL
from lapsecast.sources.split_store import write_split_sets
from lapsecast.sources.tables import load_table


def temporal_splits(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: str = "stump",
) -> DataFrame:
    """Write the configured train and test sets, and return each set's record count, site count and issue date range.

    ``config`` requires only ``splits`` and ``split_column``, which can be any date column of a record.
    """
    settings = read_settings(config)
    split_column = settings["split_column"]
    splits = parse_splits(settings["splits"])
    licenses_df = load_table(spark, data_dir, "licenses")
    records_df = with_dates(licenses_df.distinct()).select(
        *licenses_df.columns, *dict.fromkeys(["issued", split_column])
    )
    stored_df = write_split_sets(
        records_df,
        split_column,
        splits,
        f"{resolve_output_dir(spark, output_dir)}/split_records",
    )

    def aggregate_site_stats(split_set: SplitSet) -> Column:
        is_in_set = split_set.span.contains(split_column)
        issued = when(is_in_set, col("issued"))
        return struct(
            count_if(is_in_set).alias("records"),
            F.min(issued).alias("first"),
            F.max(issued).alias("last"),
        )

    def aggregate_set_stats(split_set: SplitSet, site_stats: Column) -> Column:
        return struct(
            split_set.key().alias("key"),
            lit(split_set.name).alias("split_name"),
            coalesce(F.sum(site_stats["records"]), lit(0)).alias("records"),
            count_if(site_stats["records"] > 0).alias("sites"),
            F.min(site_stats["first"]).alias("first_issued"),
            F.max(site_stats["last"]).alias("last_issued"),
        )

    split_sets = get_split_sets(splits)
    site_stats_df = stored_df.groupBy(*SITE).agg(
        array(*map(aggregate_site_stats, split_sets)).alias("sets")
    )
    set_stats_df = site_stats_df.agg(
        array(
            *(
                aggregate_set_stats(split_set, col("sets")[i])
                for i, split_set in enumerate(split_sets)
            )
        ).alias("sets")
    )
    return set_stats_df.select(inline_outer("sets")).select("key.*", "*").drop("key")


def date_holdouts(
    spark: SparkSession, data_dir: str, first_test_day: date = date(2015, 1, 1)
) -> DataFrame:
    """Assign each dated record to train or test under two holdout rules: a fixed cutoff date and the most recent year."""
    records_df = filter_dated(load_records(spark, data_dir)).select(
        "license_id", "issued"
    )
    assigned_df = hold_out_from_date(
        records_df, "issued", first_test_day, role="fixed_role"
    )
    return hold_out_recent(assigned_df, "issued", role="recent_role").distinct()


def random_holdout(
    spark: SparkSession, data_dir: str, test_fraction: float = 0.3, seed: int = 0
) -> DataFrame:
    """Randomly assign each saved feature row to train or test, deterministically for a given seed."""
    features_df = load_table(spark, data_dir, "saved_features").select(
        "row_id", "panel_year", LABEL
    )
    return hold_out_random(features_df, ["row_id"], test_fraction, seed)
