"""Tests for deduplicating rows and joining a lookup table in a single shuffle."""

from lapsecast.operators.joins import deduplicated_lookup_join
from tests.support import get_executed_plan, make_df, to_sorted_tuples


def test_deduplicates_with_skewed_null_and_special_float_join_keys(spark):
    keys = [(1, 0.0)] * 1500 + [
        (1, -0.0),
        (None, 2.0),
        (2, None),
        (None, None),
        (3, float("nan")),
        (4, 1.0),
    ]
    df = make_df(
        spark, "id int, a int, b double", [(i, *key) for i, key in enumerate(keys)] * 2
    )
    lookup_rows = [
        (1, 0.0, "zero"),
        (None, 2.0, "no a"),
        (2, None, "no b"),
        (None, None, "none"),
        (3, float("nan"), "nan"),
    ]
    lookup_df = make_df(spark, "a bigint, b double, name string", lookup_rows).hint(
        "merge"
    )
    joined_df = deduplicated_lookup_join(df, lookup_df, ["a", "b"], ["id"]).select(
        "id", "name"
    )
    assert to_sorted_tuples(joined_df) == list(
        enumerate(["zero"] * 1501 + ["no a", "no b", "none", "nan", None])
    )
    assert get_executed_plan(joined_df).count("Exchange hashpartitioning") == 2


def test_wide_row_deduplication_reuses_join_sort(spark):
    df = make_df(
        spark,
        "id int, a int, text string",
        [(None, 1, "no id"), (1, 1, None), (2, 1, "two")] * 3,
    )
    joined_df = deduplicated_lookup_join(
        df,
        make_df(spark, "a int, name string", [(1, "one")]).hint("merge"),
        ["a"],
        ["id"],
    )
    assert to_sorted_tuples(joined_df) == [
        (None, 1, "no id", "one"),
        (1, 1, None, "one"),
        (2, 1, "two", "one"),
    ]
    plan = get_executed_plan(joined_df)
    assert "Aggregate" not in plan and plan.count("Sort [") == 2
