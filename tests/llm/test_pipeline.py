from collections import Counter
from dataclasses import replace
from itertools import pairwise

import pytest

import corpus_pipeline
from lapsecast.llm import queries
from lapsecast.llm.corpus import SCHEMAS
from lapsecast.llm.token_store import TokenStore
from lapsecast.sources.filesystem import list_names
from lapsecast.sources.outputs import read_output
from lapsecast.sources.workspace import get_shared_dir
from tests.llm.samples import (
    documents,
    perturb_text,
    sort_rows_null_safe,
    make_edge_case_rows,
    prose,
)
from tests.support import make_df, spark_settings


def write_data_dir(spark, data_dir, rows, labels, benchmark_items):
    rows_with_metadata = [
        (*row, "en", f"source{i % 2}" if row[0] else None, None)
        for i, row in enumerate(rows)
    ]
    documents(spark, rows_with_metadata, SCHEMAS["documents"]).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    make_df(spark, SCHEMAS["labels"], labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    make_df(spark, SCHEMAS["benchmark"], benchmark_items).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    # "grumb" is a synthetic toxic term.
    rows = [
        (doc_id, prose(doc_id, 80) + " grumb" * (doc_id % 5 == 0))
        for doc_id in range(200)
    ]
    item = prose(999, 12)
    rows += [
        (300, rows[1][1]),
        (301, perturb_text(rows[2][1], 0, 1)),
        (302, f"{prose(302, 50)} {item}"),
        *make_edge_case_rows()[:-1],
    ]
    labels = [(doc_id, 1, int(doc_id % 5 == 0)) for doc_id in range(150)]
    data_dir = write_data_dir(spark, tmp_path, rows, labels, [(1, item)])
    output_dir = f"{tmp_path}/output"
    initial_entries = list_names(spark, get_shared_dir(spark))
    manifest = corpus_pipeline.run(spark, data_dir, output_dir).collect()
    assert list_names(spark, get_shared_dir(spark)) == initial_entries

    stage_dfs = [
        read_output(spark, f"{output_dir}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        df.columns == spark.read.parquet(f"{data_dir}/documents.parquet").columns
        for df in stage_dfs
    )
    non_toxic, deduplicated, decontaminated, mixed = (
        Counter(row.doc_id for row in df.select("doc_id").collect()) for df in stage_dfs
    )
    assert Counter(doc_id for doc_id, _ in rows) - non_toxic == Counter(
        range(0, 200, 5)
    )
    assert non_toxic - deduplicated == Counter([300, 301, 9003])
    assert deduplicated - decontaminated == Counter([302])
    assert mixed <= decontaminated + decontaminated and mixed.total() == pytest.approx(
        1.5 * decontaminated.total(), rel=0.05
    )
    assert Counter(row.doc_id for row in manifest) == mixed
    assert (
        TokenStore.open(spark, f"{output_dir}/tokens").documents().count()
        == mixed.total()
    )

    assert sort_rows_null_safe(
        corpus_pipeline.run(spark, data_dir, output_dir)
    ) == sort_rows_null_safe(manifest)
    assert len(list_names(spark, f"{output_dir}/tokens")) == 1


def test_handles_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_data_dir(spark, tmp_path, [], [], [])
        ).collect()
        == []
    )


def test_rerun_resumes_from_first_invalidated_stage(spark, tmp_path, monkeypatch):
    executed_stages = []
    stage_names = [name for name, _ in corpus_pipeline.STAGES]
    stub_stages = [
        (
            name,
            lambda spark, docs, sf_dir, name=name: executed_stages.append(name) or docs,
        )
        for name in stage_names
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stub_stages)
    data_dir = write_data_dir(spark, tmp_path, [(1, "one")], [(1, 1, 0)], [(1, "item")])
    output_dir = f"{tmp_path}/output"

    def run_and_record_stages():
        executed_stages.clear()
        corpus_pipeline.run(spark, data_dir, output_dir)
        return executed_stages

    assert run_and_record_stages() == stage_names and run_and_record_stages() == []
    for table, first_invalidated in (("benchmark", 2), ("labels", 0), ("documents", 0)):
        spark.read.parquet(f"{data_dir}/{table}.parquet").write.mode("append").parquet(
            f"{data_dir}/{table}.parquet"
        )
        assert run_and_record_stages() == stage_names[first_invalidated:]
    monkeypatch.setattr(queries, "SOURCE_MIX", replace(queries.SOURCE_MIX, seed=7))
    assert (
        run_and_record_stages() == stage_names[3:]
        and corpus_pipeline.run(spark, data_dir, output_dir).count() == 2
    )


def test_tokens_preserve_mix_order_regardless_of_input_splits(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        queries,
        "SOURCE_MIX",
        replace(queries.SOURCE_MIX, block_words=64, shard_words=9000),
    )
    rows = [(i, prose(i, i % 90), "en", f"s{i % 3}", 0) for i in range(1200)]
    docs_df = documents(spark, rows, SCHEMAS["documents"])
    mixed_df = corpus_pipeline.mix_sources(spark, docs_df, "")
    mixed_df.write.option("parquet.block.size", 4000).parquet(f"{tmp_path}/mixed")
    expected_order = [row.doc_id for row in mixed_df.collect()]
    manifests = [
        corpus_pipeline.write_token_ids(spark, mixed_df, "").orderBy("start").collect()
    ]
    for max_partition_bytes in (20_000, 128 << 20):
        with spark_settings(
            spark, {"spark.sql.files.maxPartitionBytes": max_partition_bytes}
        ):
            manifest_df = corpus_pipeline.write_token_ids(
                spark, spark.read.parquet(f"{tmp_path}/mixed"), ""
            )
            manifests.append(manifest_df.orderBy("start").collect())
    assert (
        manifests[0] == manifests[1] == manifests[2]
        and [row.doc_id for row in manifests[0]] == expected_order
    )
    assert all(
        row.start + row.n_tokens == next_row.start
        for row, next_row in pairwise(manifests[0])
    )
