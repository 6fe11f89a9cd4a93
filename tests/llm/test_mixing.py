from collections import Counter
from dataclasses import replace
from itertools import cycle
from math import comb

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from lapsecast.llm import queries
from lapsecast.llm.mixing import (
    MixConfig,
    draw_without_replacement,
    mix_documents,
    plan_mix,
    compute_source_targets,
    split_quotas,
)
from tests.llm.samples import (
    documents,
    sort_rows_null_safe,
    make_edge_case_rows,
    prose,
    tokenize_on_whitespace,
)
from tests.support import make_df, read_rows, sample_dir, spark_settings

SOURCE_DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"
RECIPE = MixConfig((3, 1, 2), scale=1.5, max_epochs=2, block_words=64, shard_words=5000)


def reference_targets(sizes, config):
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source or "")),
            cycle(config.weights),
        )
    )
    targets, remaining_budget = {}, config.scale * sum(sizes.values())
    while weights:
        shares = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_sources = [
            source
            for source in shares
            if shares[source] > config.max_epochs * sizes[source]
        ]
        if not capped_sources:
            return targets | shares
        for source in capped_sources:
            targets[source] = config.max_epochs * sizes[source]
            remaining_budget -= targets[source]
            del weights[source]
    return targets


def sum_by_key(pairs):
    totals = Counter()
    for key, value in pairs:
        totals[key] += value
    return totals


def assert_meets_targets(report, rows):
    sizes = sum_by_key(
        (source, len(tokenize_on_whitespace(text))) for _, text, source in rows
    )
    targets = reference_targets(sizes, RECIPE)
    expected = [
        (doc_id, len(tokenize_on_whitespace(text)), sizes[source])
        for doc_id, text, source in rows
    ]
    assert sort_rows_null_safe(row[:3] for row in report) == sort_rows_null_safe(
        expected
    )
    assert all(
        row.target == pytest.approx(targets[row.source])
        and 0 <= row.taken <= 2 * row.size
        for row in report
    )
    assert dict(sum_by_key((row.source, row.taken) for row in report)) == pytest.approx(
        targets, abs=0.501
    )


@pytest.fixture(scope="module")
def rows():
    sources = ["web", "web", "web", "web", "Books", "é", "", None, "web", "code"]
    rows = [(seed, prose(seed, seed % 90), sources[seed % 10]) for seed in range(600)]
    return [
        *rows,
        *((*row, "odd") for row in make_edge_case_rows()[:-1]),
        (700, None, "blank"),
        (701, prose(1, 9000), "long"),
    ]


def test_meets_exact_word_targets_regardless_of_partitioning(spark, rows):
    config = replace(RECIPE, cut_last=True)
    report = (
        plan_mix(documents(spark, rows, SOURCE_DOCUMENT_SCHEMA), config)
        .report()
        .collect()
    )
    assert_meets_targets(report, rows)
    shuffle_conf = {
        "spark.sql.shuffle.partitions": 5,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with spark_settings(spark, shuffle_conf):
        repartitioned_report = (
            plan_mix(
                documents(spark, rows[::-1], SOURCE_DOCUMENT_SCHEMA).repartition(4),
                config,
            )
            .report()
            .collect()
        )
    assert sort_rows_null_safe(repartitioned_report) == sort_rows_null_safe(report)


def test_shards_are_balanced_and_interleave_sources(spark, rows):
    rows = rows[:-1]
    docs_df = documents(spark, rows, SOURCE_DOCUMENT_SCHEMA)
    mixed_df = mix_documents(docs_df, RECIPE)
    assert mixed_df.columns == docs_df.columns
    sampled_rows = mixed_df.select(
        "doc_id", "text", "source", spark_partition_id().alias("part")
    ).collect()
    assert Counter(row[:3] for row in sampled_rows) <= Counter(rows * 2)
    targets = reference_targets(
        sum_by_key(
            (source, len(tokenize_on_whitespace(text))) for _, text, source in rows
        ),
        RECIPE,
    )
    words_per_source = sum_by_key(
        (row.source, len(tokenize_on_whitespace(row.text))) for row in sampled_rows
    )
    assert all(
        abs(words_per_source[source] - target) <= 45
        for source, target in targets.items()
    )
    words_per_shard = sum_by_key(
        (row.part, len(tokenize_on_whitespace(row.text))) for row in sampled_rows
    )
    assert len(words_per_shard) == np.ceil(sum(targets.values()) / RECIPE.shard_words)
    assert max(words_per_shard.values()) < 1.4 * min(words_per_shard.values())
    assert (
        sum(a.source != b.source for a, b in zip(sampled_rows, sampled_rows[1:]))
        > len(sampled_rows) / 2
    )


def test_targets_respect_named_weights_and_epoch_caps(spark):
    sizes_df = make_df(
        spark,
        "source string, source_size bigint",
        [("a", 100), ("b", 10), (None, 50), ("unlisted", 40)],
    )
    for scale, expected in (
        (0.5, {"a": 60, "b": 20, None: 20}),
        (9, {"a": 200, "b": 20, None: 100}),
    ):
        targets_df = compute_source_targets(
            sizes_df,
            MixConfig({"a": 3, "b": 6, None: 1, "absent": 5}, scale, max_epochs=2),
        )
        assert {row.source: row.quota for row in targets_df.collect()} == {
            **expected,
            "unlisted": 0,
        }


def test_split_quotas_is_exact_with_hypergeometric_variance(spark):
    quotas = [60_000, 30_000, 9_999, 1, 0]
    num_shards = 1000
    runs = split_quotas(
        make_df(spark, "source_no int, draws bigint", enumerate(quotas)),
        num_shards,
        seed=1,
    ).collect()
    assert sum_by_key((run.shard, run.draws) for run in runs) == dict.fromkeys(
        range(num_shards), 100
    )
    for source, quota in enumerate(quotas):
        draw_ranges = (
            range(run.first_draw, run.first_draw + run.draws)
            for run in runs
            if run.source_no == source
        )
        assert sorted(
            draw for draw_range in draw_ranges for draw in draw_range
        ) == list(range(quota))
    assert np.var([run.draws for run in runs if run.source_no == 0]) == pytest.approx(
        100 * 0.6 * 0.4, rel=0.15
    )


def test_draws_follow_the_hypergeometric_distribution():
    rng = np.random.default_rng(0)
    population = np.array([5, 3, 2, 0])
    frequencies = Counter(
        tuple(draw_without_replacement(population, 4, rng)) for _ in range(20_000)
    )
    for sample, count in frequencies.items():
        assert sum(sample) == 4
        assert count / 20_000 == pytest.approx(
            np.prod([*map(comb, population, sample)]) / comb(10, 4), abs=0.01
        )


def test_split_quotas_is_exact_for_billions_of_blocks(spark):
    quotas = [30 * 10**9, 20 * 10**9 - 1, 1]
    runs = split_quotas(
        make_df(spark, "source_no int, draws bigint", enumerate(quotas)), 500, seed=1
    ).collect()
    assert sum_by_key((run.shard, run.draws) for run in runs) == dict.fromkeys(
        range(500), 10**8
    )
    assert sum_by_key((run.source_no, run.draws) for run in runs) == dict(
        enumerate(quotas)
    )
    assert np.var([run.draws for run in runs if run.source_no == 0]) == pytest.approx(
        10**8 * 0.6 * 0.4, rel=0.2
    )


def test_output_word_counts_match_plan_report(spark, rows):
    rows, config = [*rows, (*make_edge_case_rows()[-1], "web")], replace(
        RECIPE, cut_last=True
    )
    docs_df = documents(spark, rows, SOURCE_DOCUMENT_SCHEMA)
    mixed_rows = mix_documents(docs_df, config).select("doc_id", "text").collect()
    planned_counts = sum_by_key(
        (row.doc_id, row.taken) for row in plan_mix(docs_df, config).report().collect()
    )
    assert (
        sum_by_key(
            (doc_id, len(tokenize_on_whitespace(text))) for doc_id, text in mixed_rows
        )
        == planned_counts
    )
    truncated = set(map(tuple, mixed_rows)) - {row[:2] for row in rows}
    assert truncated and all(
        any(row[0] == doc_id and row[1].startswith(text) for row in rows)
        for doc_id, text in truncated
    )


def test_handles_empty_input_and_rejects_negative_weights(spark):
    assert (
        mix_documents(documents(spark, [], SOURCE_DOCUMENT_SCHEMA), RECIPE).count() == 0
    )
    with pytest.raises(ValueError):
        MixConfig([1, -1])


def test_source_mix_meets_targets(spark):
    rows = [
        (row["doc_id"], row["text"], row["source"])
        for row in read_rows(sample_dir("sf0.01"), "documents")
    ]
    assert_meets_targets(
        queries.source_mix(spark, sample_dir("sf0.01")).collect(), rows
    )
