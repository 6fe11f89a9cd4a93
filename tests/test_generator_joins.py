"""Tests for how much data feature generator joins shuffle."""

import pytest
from pyspark.sql.functions import col

from lapsecast.operators.features import FeatureBuilder
from lapsecast.operators.generators import join_generated_features
from lapsecast.operators.neighborhood import ZIP_COUNT
from lapsecast.operators.records import load_records
from lapsecast.plans.custom_run import site_age
from tests.support import (
    get_executed_plan,
    make_df,
    make_license_row,
    spark_settings,
    to_sorted_tuples,
    write_tables,
)


def test_generator_join_input_excludes_per_site_year_maps(spark, tmp_path):
    licenses = [make_license_row(year, 1, f"1/1/{year}") for year in range(2010, 2015)]
    records_df = load_records(
        spark, write_tables(tmp_path, licenses=licenses)
    ).withColumn("fee", col("license_id"))
    training_df = FeatureBuilder(["fee"], [ZIP_COUNT], [site_age]).training_table(
        records_df
    )
    actual = to_sorted_tuples(
        training_df.select(
            "panel_year", "num_sites", ZIP_COUNT.output, "fee", "site_age"
        )
    )
    assert actual == [
        (2010, 1, 0, None, 0),
        (2011, 1, 0, 2010, 1),
        (2012, 1, 0, 2011, 2),
    ]
    last_join = training_df._jdf.queryExecution().optimizedPlan()
    while last_join.nodeName() != "Join":
        last_join = last_join.child()
    assert "map<" not in last_join.left().schema().catalogString()


def test_business_year_generators_share_one_panel_shuffle(spark):
    key_schema = "account_number bigint, site_number bigint, panel_year int"
    keys = [(1, 1, 2010), (1, 1, 2011)]
    joined_df = panel_df = make_df(spark, key_schema, keys)
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        for name, key in zip("ab", keys):
            joined_df = join_generated_features(
                joined_df,
                make_df(spark, f"{key_schema}, {name} int", [(*key, 7)]),
                [],
                name,
            )
        assert to_sorted_tuples(joined_df) == [
            (1, 1, 2010, 7, None),
            (1, 1, 2011, None, 7),
        ]
        assert get_executed_plan(joined_df).count("Exchange hashpartitioning") == 3
        with pytest.raises(Exception, match="twice has more than one row"):
            join_generated_features(
                panel_df,
                make_df(spark, f"{key_schema}, c int", [(*keys[0], 7)] * 2),
                [],
                "twice",
            ).collect()
