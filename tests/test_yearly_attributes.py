"""Tests for which years of attributes are read when building a split's train and test sets."""

from datetime import date

from pyspark.sql.functions import col

from lapsecast.operators import features
from lapsecast.operators.records import load_records
from lapsecast.operators.splits import build_as_of_splits
from tests.support import make_license_row, to_sorted_tuples, write_tables


def test_attributes_are_read_only_through_last_lookback_year(
    spark, tmp_path, monkeypatch
):
    licenses = [make_license_row(year, 1, f"1/1/{year}") for year in range(2007, 2019)]
    records_df = load_records(
        spark, write_tables(tmp_path, licenses=licenses)
    ).withColumn("fee", col("license_id"))
    captured_dfs = []
    original_first_per_key = features.first_per_key
    monkeypatch.setattr(
        features,
        "first_per_key",
        lambda df, *args: captured_dfs.append(df) or original_first_per_key(df, *args),
    )
    split_sets_df = features.FeatureBuilder(["fee"], []).split_sets(
        records_df, build_as_of_splits(date(2002, 1, 1), [2010])
    )
    actual = to_sorted_tuples(split_sets_df.select("set_role", "panel_year", "fee"))
    assert actual == [
        ("test", 2010, 2009),
        ("train", 2007, None),
        ("train", 2008, 2007),
    ]
    assert to_sorted_tuples(captured_dfs[0].select("issue_year")) == [
        (2007,),
        (2008,),
        (2009,),
    ]
