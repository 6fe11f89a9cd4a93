"""Queries that run each corpus operator on the full tables of a data directory, using production settings."""

import os
import zlib
from collections.abc import Iterator
from dataclasses import replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    format_string,
    lit,
    sha2,
    size,
    transform,
    when,
)

from lapsecast.llm import frames
from lapsecast.llm.batches import small_batches
from lapsecast.llm.corpus import load
from lapsecast.llm.decontamination import find_contamination
from lapsecast.llm.expressions import concat_sorted_distinct
from lapsecast.llm.infilling import InfillingConfig
from lapsecast.llm.jaccard import JaccardJoin
from lapsecast.llm.license_rules import BASE_PHRASES
from lapsecast.llm.license_scan import scan_licenses
from lapsecast.llm.mixing import MixConfig, plan_mix
from lapsecast.llm.periodic_runs import collapse_runs, most_repeated_run
from lapsecast.llm.quality import evaluate_quality
from lapsecast.llm.search import SearchIndex
from lapsecast.llm.secret_scan import GENERIC_RULES, scan_secrets
from lapsecast.llm.substring_dedup import remove_repeated_passages
from lapsecast.llm.token_store import TokenStore, write_tokens
from lapsecast.llm.toxicity import ClassifierChain, fit_chain
from lapsecast.llm.url_filter import RULE_SCHEMA, filter_urls
from lapsecast.sources.outputs import resolve_output_dir
from lapsecast.sources.tables import create_small_table
from lapsecast.sources.workspace import materialize, temporary_tables

# Crawl-specific site rules, which take precedence over all other rules.
SITE_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}
# Hostname keywords that indicate gambling, adult, pharmacy and advertising sites.
BLOCKED_HOST_WORDS = (
    "casino",
    "bets",
    "poker",
    "adult",
    "porn",
    "xxx",
    "pills",
    "ads",
    "spam",
)
TOXIC_THRESHOLD = 0.5
SOURCE_MIX = MixConfig(weights=(3, 1, 2), scale=1.5, max_epochs=2)
TOKENIZER_FILE, END_ID = "byte_bpe_50k.json", 0


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the longest matching site ``rule``, falling back to hostname keywords."""
    rules = [
        {"pattern": pattern, "action": action, "priority": 1}
        for pattern, action in SITE_RULES.items()
    ]
    rules += [
        {"pattern": f"*^{word}^*", "action": "block", "priority": 0}
        for word in BLOCKED_HOST_WORDS
    ]
    verdicts = filter_urls(
        load(spark, data_dir, "pages"), create_small_table(spark, rules, RULE_SCHEMA)
    )
    site_rule = when(col("priority") == 1, col("pattern")).alias("rule")
    return verdicts.select(
        "page_id",
        "host",
        "path",
        site_rule,
        "verdict",
        col("pattern").alias("decided_by"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking pairs at a Jaccard threshold of 0.85 over four-word shingles."""
    groups = JaccardJoin(ngram=4, threshold=0.85).components(
        load(spark, data_dir, "documents"), count_links=False
    )
    return groups.select("doc_id", "n_shingles", "component_id")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and compute a digest of the matched item ids."""
    contamination = find_contamination(
        load(spark, data_dir, "documents"),
        load(spark, data_dir, "benchmark"),
        window=10,
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size(col("item_ids")).alias("n_items"),
        sha2(concat_sorted_distinct(col("item_ids").cast("array<string>")), 256).alias(
            "items_sha256"
        ),
        (col("n_hit") > 0).alias("contaminated"),
    )


def toxicity_model(docs: DataFrame, data_dir: str) -> ClassifierChain:
    """Fit a classifier chain on the labels in ``data_dir`` that predicts ``junk`` first, then ``toxic``."""
    labels = load(docs.sparkSession, data_dir, "labels").select(
        "doc_id", (1 - col("quality")).alias("junk"), "toxic"
    )
    return fit_chain(docs, labels, ["junk", "toxic"])


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a toxicity flag for each document, with the probabilities from both classifiers in the chain."""
    docs = load(spark, data_dir, "documents")
    return (
        toxicity_model(docs, data_dir)
        .score(docs)
        .select(
            "doc_id",
            (col("toxic") >= TOXIC_THRESHOLD).alias("is_toxic"),
            col("toxic").alias("toxic_probability"),
            col("junk").alias("junk_probability"),
        )
    )


def deduplicated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove long passages that already appear in an earlier document, and report the removed spans."""
    deduplicated = remove_repeated_passages(load(spark, data_dir, "documents"))
    return deduplicated.withColumn(
        "removed", _format_spans(col("removed"), "start", "end")
    )


def similar_documents(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` BM25 matches for each document whose id is divisible by 20, querying with its full text."""
    docs = load(spark, data_dir, "documents")
    queries = docs.where(col("doc_id") % 20 == 0).select(
        col("doc_id").alias("query_id"), "text"
    )
    with temporary_tables(spark) as keep:
        return keep(SearchIndex.build(docs, cluster_by="lang").search(queries, k))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels, with the confidence of the best match as ``score``.

    The three base phrases are counted and labelled wherever they occur, including inside a longer statement.
    """
    scanned = scan_licenses(load(spark, data_dir, "documents"))
    return scanned.withColumn(
        "base",
        F.filter("detections", lambda detection: detection.rule < len(BASE_PHRASES)),
    ).select(
        "doc_id",
        "n_words",
        _array_size(col("base")).alias("n_base"),
        array_min("base.start").cast("bigint").alias("first_word"),
        array_max("base.start").cast("bigint").alias("last_word"),
        concat_sorted_distinct(col("base.label")).alias("base_labels"),
        concat_sorted_distinct(concat("base.label", "licenses.label")).alias("labels"),
        (coalesce(array_max("licenses.priority"), lit(0)) / 100).alias("score"),
    )


def tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the path of the production tokenizer in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def token_manifest(store: TokenStore) -> DataFrame:
    """Return each stored document's offset in the token stream and the CRC-32 of its ids as little-endian int32."""

    def add_checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, offsets = (
                batch["ids"].values.to_numpy().astype("<i4", copy=False),
                batch["ids"].offsets.to_numpy(),
            )
            checksums = pa.array(
                [
                    zlib.crc32(ids[start:end])
                    for start, end in zip(offsets, offsets[1:])
                ],
                pa.int64(),
            )
            yield batch.drop_columns("ids").append_column("ids_crc32", checksums)

    stored_docs = store.documents().select("doc_id", "start", "n_tokens", "ids")
    with small_batches(stored_docs.sparkSession):
        return materialize(
            stored_docs.mapInArrow(
                add_checksums, stored_docs.drop("ids").schema.add("ids_crc32", "long")
            )
        )


def token_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the token ids of all documents in ``doc_id`` order, and return the manifest read back from the files."""
    path = f"{resolve_output_dir(spark, output_dir)}/tokens"
    return token_manifest(
        write_tokens(
            load(spark, data_dir, "documents"),
            path,
            tokenizer_path(tokenizer_dir),
            END_ID,
        )
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's sampled word count and shards in the production mix; word targets are met exactly."""
    with temporary_tables(spark) as keep:
        report = plan_mix(
            load(spark, data_dir, "documents"), replace(SOURCE_MIX, cut_last=True)
        ).report()
        return keep(report.withColumn("shards", array_join("shards", ",")))


def secret_spans(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the credential spans in each document, with counts and a digest for the three generic kinds.

    The scan ledger is stored in ``output_dir``, so later calls with the same directory scan only new content.
    """

    def format_findings(findings: Column) -> Column:
        return _format_spans(findings, "kind", "start", "end")

    def count_findings(kind: str) -> Column:
        return _array_size(
            F.filter("findings", lambda finding: finding.kind == kind)
        ).alias(f"n_{kind}")

    scanned = scan_secrets(
        load(spark, data_dir, "documents"),
        f"{resolve_output_dir(spark, output_dir)}/secret_ledger",
    )
    return scanned.select(
        "doc_id",
        *(count_findings(rule.kind) for rule in GENERIC_RULES),
        sha2(
            format_findings(
                F.filter("findings", lambda finding: finding.rule < len(GENERIC_RULES))
            ),
            256,
        ).alias("base_sha256"),
        format_findings(col("findings")).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document against the fixed quality rules and flag outliers within its language and source."""
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    with temporary_tables(spark) as keep:
        verdicts = evaluate_quality(load(spark, data_dir, "documents"))
        return keep(
            verdicts.select(
                "doc_id",
                *count_columns,
                "base_failed",
                "kept",
                "distance",
                "oddest_statistic",
            )
        )


def periodic_run_report(docs: DataFrame) -> DataFrame:
    """Return each document's run count, most repeated run, and digests of its runs and collapsed text."""

    def format_run(run: Column) -> Column:
        return format_string("%d,%d,%d\n", run["start"], run["length"], run["period"])

    report = (
        collapse_runs(docs)
        .withColumn("top", most_repeated_run(col("runs")))
        .select(
            "doc_id",
            _array_size(col("runs")).alias("n_runs"),
            "top.*",
            expr("1000 * top.length div top.period").alias("exponent_milli"),
            sha2(array_join(transform("runs", format_run), ""), 256).alias(
                "runs_sha256"
            ),
            sha2("collapsed", 256).alias("collapsed_sha256"),
        )
    )
    with small_batches(docs.sparkSession):
        return materialize(report)


def infilling_examples(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the corpus as frames, apply infilling, and return each document's split points and round-trip digests."""
    infilling = InfillingConfig()
    path = f"{resolve_output_dir(spark, output_dir)}/frames"
    examples = infilling.apply(
        frames.FrameStore.write(
            load(spark, data_dir, "documents"), path, infilling.markers
        )
    )
    digests = {
        "output_sha256": frames.sha256(col("output")),
        "restored_sha256": frames.sha256(infilling.restore(col("output"), col("form"))),
    }
    with small_batches(spark):
        return materialize(
            examples.withColumns(digests)
            .drop("output")
            .withColumnRenamed("n_chars", "n")
        )


def _array_size(values: Column) -> Column:
    return size(values).cast("bigint")


def _format_spans(spans: Column, *fields: str) -> Column:
    return array_join(
        transform(spans, lambda span: concat_ws(":", *(span[name] for name in fields))),
        ",",
    )
