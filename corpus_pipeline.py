"""Pipeline from raw documents to training tokens.

Each stage is a function of the session, the previous stage's documents and the data directory. Its output is
written to Parquet and read back by the next stage, so no stage depends on executors used by another.
Every stage processes texts of any length without truncation and returns empty output for empty input.
All stages except the last pass extra columns through unchanged, regardless of their names.
"""

import hashlib
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

import lapsecast
from lapsecast.llm import queries
from lapsecast.llm.corpus import load
from lapsecast.llm.decontamination import remove_contaminated
from lapsecast.llm.jaccard import JaccardJoin
from lapsecast.llm.mixing import mix_documents
from lapsecast.llm.token_store import write_tokens
from lapsecast.sources.fingerprints import files_fingerprint, refresh_output
from lapsecast.sources.outputs import resolve_output_dir
from lapsecast.sources.workspace import temporary_tables

NEAR_DUPLICATES = JaccardJoin(ngram=5, threshold=0.8)
BENCHMARK_WINDOW = 10


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labelled documents and drop the documents it classifies as toxic.

    Rows are scored on text only, so duplicate rows get the same result and no id is required. Null and empty
    texts are scored at the model's base rate. If there are no labels, all rows are kept.
    """
    return queries.toxicity_model(docs, sf_dir).reject(
        docs, ["toxic"], queries.TOXIC_THRESHOLD
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by 0.8 Jaccard similarity of five-word shingles, keeping the lowest id in each cluster.

    One copy of a duplicate row is kept, and a null id is kept only if its cluster has no other id. Texts
    without words, including nulls, never match and are always kept.
    """
    return NEAR_DUPLICATES.deduplicate(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words from a benchmark item.

    Rows are matched on text only, including duplicate rows and rows with a null id. Null and empty texts are kept.
    """
    return remove_contaminated(
        docs, load(spark, sf_dir, "benchmark"), window=BENCHMARK_WINDOW
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times to match the source weights, and shuffle into shards.

    Null is treated as a separate source, and duplicate rows count individually. Texts without words are dropped.
    """
    return mix_documents(docs, queries.SOURCE_MIX)


def write_token_ids(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write token ids in the order produced by mixing, and return one manifest row per document copy.

    A null or empty text produces only the end token id. ``source`` is the only extra column stored.
    """
    path = f"{resolve_output_dir(spark, output_dir)}/tokens"
    store = write_tokens(
        docs,
        path,
        queries.tokenizer_path(),
        queries.END_ID,
        sort_by_id=False,
        metadata=["source"],
    )
    return queries.token_manifest(store)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("token_ids", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the manifest of the token store ``<output_dir>/tokens``.

    A rerun with the same ``output_dir`` reuses completed stages up to the first one whose input,
    auxiliary tables or settings have changed.
    """
    output_root = resolve_output_dir(spark, output_dir)
    docs = load(spark, sf_dir, "documents")
    current_path = f"{sf_dir}/documents.parquet"
    dependencies = _stage_dependencies(spark, sf_dir)
    for name, stage in STAGES:
        cache_key = [
            files_fingerprint(spark, current_path),
            dependencies[name],
            lapsecast.__version__,
        ]
        current_path = f"{output_root}/{name}"
        kwargs = {"output_dir": output_root} if stage is write_token_ids else {}
        with temporary_tables(spark):
            docs = refresh_output(
                spark,
                current_path,
                cache_key,
                partial(stage, spark, docs, sf_dir, **kwargs),
            )
    return docs


def _stage_dependencies(spark: SparkSession, sf_dir: str) -> dict[str, list]:
    """Return the fingerprints and settings that each stage depends on, apart from its input documents."""
    return {
        "toxicity": [
            files_fingerprint(spark, f"{sf_dir}/labels.parquet"),
            queries.TOXIC_THRESHOLD,
        ],
        "near_duplicates": [NEAR_DUPLICATES],
        "decontamination": [
            files_fingerprint(spark, f"{sf_dir}/benchmark.parquet"),
            BENCHMARK_WINDOW,
        ],
        "mixing": [queries.SOURCE_MIX],
        "token_ids": [
            hashlib.sha256(Path(queries.tokenizer_path()).read_bytes()).hexdigest(),
            queries.END_ID,
        ],
    }
