"""Tests that the large-group operators return exact results when a group spans many partitions."""

import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, sha2, spark_partition_id, when

from lapsecast.operators.cogroups import cogroup_in_chunks
from lapsecast.operators.components import connected_components
from lapsecast.operators.joins import (
    attach,
    lookup_join,
    salted_lookup_join,
    with_group_stats,
)
from lapsecast.operators.quantiles import exact_quantiles
from lapsecast.operators.ranking import top_n_per_group, with_rank, with_running_totals
from lapsecast.plans import (
    audit,
    audit_sql,
    neighborhood,
    neighborhood_sql,
    panel,
    scores,
    scores_sql,
)
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    make_df,
    spark_settings,
    run_duckdb_sql,
    to_sorted_tuples,
)


@pytest.fixture(autouse=True)
def as_on_large_data(spark):
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with spark_settings(spark, settings):
        yield


@pytest.fixture
def skewed_rows():
    rng = random.Random(1)
    return [
        (rng.choice(["hot"] * 6 + ["a", "b", None]), rng.randrange(60))
        for _ in range(900)
    ] + [("lone", 5)]


def test_ranks_continue_across_partitions(spark, skewed_rows):
    ranked_df = with_rank(
        make_df(spark, "g string, x int", skewed_rows),
        ["g"],
        [desc("x")],
        totals={"all": "x"},
    )
    expected = []
    for group in {group for group, _ in skewed_rows}:
        values = sorted((x for g, x in skewed_rows if g == group), reverse=True)
        expected += [
            (group, x, rank, len(values), sum(values))
            for rank, x in enumerate(values, start=1)
        ]
    assert Counter(to_sorted_tuples(ranked_df)) == Counter(expected)


def test_duplicate_rows_are_ranked_across_partitions(spark):
    ranked_df = with_rank(
        spark.range(0, 4000, numPartitions=8).select((col("id") * 0).alias("x")),
        [],
        ["x"],
    )
    assert [rank for (rank,) in to_sorted_tuples(ranked_df.select("rank"))] == list(
        range(1, 4001)
    )
    assert (
        max(spark.read.parquet(file).count() for file in ranked_df.inputFiles()) <= 1000
    )


def test_running_totals_continue_across_partitions(spark):
    rows = [(i % 7 == 0, i, i % 5) for i in range(500)]
    totals = to_sorted_tuples(
        with_running_totals(
            make_df(spark, "g boolean, at int, x int", rows), ["g"], ["at"], ["x"]
        )
    )
    for group in (False, True):
        expected = list(accumulate(x for g, _, x in rows if g == group))
        assert [row[3:] for row in totals if row[0] == group] == [
            (running_total, expected[-1]) for running_total in expected
        ]


@pytest.mark.parametrize("by", [[], ["g"]])
def test_top_n_per_group(spark, by):
    top_df = top_n_per_group(
        make_df(spark, "g int, x int", [(1, x) for x in range(50)]),
        by,
        [desc("x")],
        2,
        "place",
    )
    assert to_sorted_tuples(top_df) == [(1, 48, 2), (1, 49, 1)]


def test_quantiles_equal_numpy(spark, skewed_rows):
    invalid_rows = [("hot", None), ("hot", float("nan")), ("void", float("inf"))]
    actual = to_sorted_tuples(
        exact_quantiles(
            make_df(spark, "g string, x double", skewed_rows + invalid_rows), "x", ["g"]
        )
    )
    assert len(actual) == 5
    for group, *quartiles in actual:
        assert (
            quartiles
            == np.quantile(
                [x for g, x in skewed_rows if g == group], [0.25, 0.5, 0.75]
            ).tolist()
        )


def test_group_stats_include_null_group(spark):
    df = make_df(spark, "g string, x int", [("a", 1), (None, 2), (None, 4)])
    assert to_sorted_tuples(with_group_stats(df, ["g"], total=F.sum("x"))) == [
        (None, 2, 6),
        (None, 4, 6),
        ("a", 1, 1),
    ]


def test_lookup_join_to_own_aggregate_uses_aqe_skew_join(spark):
    key = when(col("id") % 2 == 0, 0).otherwise(col("id")).alias("key")
    df = spark.range(0, 20_000, numPartitions=8).select(
        key, sha2(col("id").cast("string"), 256).alias("payload")
    )
    low_skew_thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
    }
    with spark_settings(spark, low_skew_thresholds):
        assert "skew=true" in get_executed_plan(
            lookup_join(df, df.groupBy("key").count(), ["key"])
        )
        assert "skew=true" not in get_executed_plan(
            df.join(df.groupBy("key").count(), "key", "left")
        )


@pytest.mark.parametrize("how", ["left", "inner", "semi"])
def test_salted_join_distributes_hot_and_null_keys_and_matches_plain_join(spark, how):
    key = (
        when(col("id") % 3 == 0, 0)
        .when(col("id") % 3 == 1, col("id"))
        .cast("int")
        .alias("key")
    )
    df = spark.range(6000).select(key, "id")
    lookup_df = spark.range(0, 6000, 2).selectExpr("id AS key", "-id AS value")
    joined_df = salted_lookup_join(df, lookup_df, ["key"], ["id"], how)
    assert_same_rows(joined_df, df.join(lookup_df, "key", how))
    partition_sizes = [
        count
        for _, count in to_sorted_tuples(
            joined_df.groupBy(spark_partition_id()).count()
        )
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 4


def test_key_with_one_percent_of_rows_is_salted_proportionally(spark):
    df = spark.range(200_000).selectExpr("if(id % 100 = 0, 0, id) AS key", "id")
    joined_df = salted_lookup_join(
        df, spark.range(200_000).toDF("key"), ["key"], ["id"], "inner"
    )
    partition_stats = to_sorted_tuples(
        joined_df.groupBy(spark_partition_id()).agg(
            count_if(col("key") == 0), F.count("*")
        )
    )
    assert (
        max(hot_count for _, hot_count, _ in partition_stats) < 1000
        and sum(row_count for *_, row_count in partition_stats) == 200_000
    )


def test_salting_hub_nodes_preserves_giant_component(spark):
    star_edges_df = spark.range(1, 9000).selectExpr(
        "id AS a", "if(id % 2 = 0, 0, 10000) AS b"
    )
    edges_df = star_edges_df.union(
        make_df(spark, "a bigint, b bigint", [(1, 2), (20_000, 20_001)])
    )
    assert to_sorted_tuples(connected_components(edges_df).groupBy("root").count()) == [
        (0, 9000),
        (20_000, 1),
    ]


def test_lookup_join_matches_int_and_bigint_keys(spark):
    lookup_df = make_df(
        spark, "key bigint, name string", [(1, "one"), (2**40, "huge"), (None, "none")]
    )
    assert to_sorted_tuples(
        lookup_join(make_df(spark, "key int", [(1,), (None,)]), lookup_df, ["key"])
    ) == [(None, None), (1, "one")]


def test_attach_raises_on_duplicate_join_key(spark):
    source_df = make_df(spark, "key int, name string", [(1, "a"), (1, "b"), (2, "c")])
    with pytest.raises(Exception, match='names has more than one row for {"key":1}'):
        attach(
            make_df(spark, "key int", [(1,), (2,)]), source_df, ["key"], "names"
        ).collect()


def test_chunked_cogroup_covers_each_pair_once_with_bounded_chunk_size(spark):
    df = make_df(
        spark,
        "g int, id int",
        [(0, i) for i in range(300)] + [(None, 1), (None, 2), (5, 1)],
    )

    def get_chunk_sizes(left, right):
        return pa.table({"left": [len(left)], "right": [len(right)]})

    chunk_sizes = to_sorted_tuples(
        cogroup_in_chunks(
            df, df, ["g"], get_chunk_sizes, "left bigint, right bigint", (15, 100)
        )
    )
    assert sum(left * right for left, right in chunk_sizes) == 300**2 + 2**2 + 1
    assert (
        max(left for left, _ in chunk_sizes) < 30
        and max(right for _, right in chunk_sizes) < 150
    )


@pytest.mark.parametrize(
    "job, sql",
    [
        pytest.param(scores.metrics_at_k, scores_sql.METRICS_AT_K, id="metrics"),
        pytest.param(
            scores.precision_recall_curves,
            scores_sql.PRECISION_RECALL_CURVES,
            id="curves",
        ),
        pytest.param(
            audit.subgroup_crosstab, audit_sql.SUBGROUP_CROSSTAB, id="crosstab"
        ),
        pytest.param(
            neighborhood.nonrenewals_in_tract,
            neighborhood_sql.NONRENEWALS_IN_TRACT,
            id="tracts",
        ),
    ],
)
def test_jobs_match_sql_without_auto_broadcast_or_partition_coalescing(
    spark, awkward_dir, job, sql
):
    assert_same_rows(job(spark, awkward_dir), run_duckdb_sql(sql, awkward_dir))


def test_scans_prune_unused_columns_and_parse_each_date_once(spark, awkward_dir):
    plan = (
        panel.site_lifespans(spark, awkward_dir)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "legal_name" not in plan and "payment_date" not in plan
    assert plan.count("RLIKE") == 2
