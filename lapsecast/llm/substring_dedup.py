"""Substring deduplication: remove passages that occur earlier in the corpus.

Texts are split into content-defined chunks, which are compared by digest. A chunk is a duplicate if it
also appears in a document with a lower id, or earlier in the same document. Individual chunks can match by
chance, so only long runs of duplicates are removed. The first occurrence of each chunk is always kept.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    struct,
    xxhash64,
)

from lapsecast.llm.batches import (
    to_list_array,
    bytes_to_texts,
    rebatch_by_text_size,
    sizes_to_offsets,
)
from lapsecast.llm.chunking import Chunks, chunk_texts
from lapsecast.llm.corpus import text_or_empty
from lapsecast.llm.hot_keys import skew_aware_join
from lapsecast.operators.joins import lookup_join
from lapsecast.sources.workspace import materialize, temporary_tables

_MAX_INT64 = 2**63 - 1
_RESULT_SCHEMA = """doc_id bigint, text string, n_chunks bigint, repeated_chars bigint, removed_chars bigint,
    removed array<struct<start: bigint, end: bigint>>"""


def remove_repeated_passages(
    docs: DataFrame, min_bytes: int = 128, radius: int = 20
) -> DataFrame:
    """Remove runs of duplicate chunks spanning at least ``min_bytes``. The average chunk size is twice ``radius``.

    Chunks at the boundaries of a passage include surrounding text and are kept. With the defaults, a 50-word
    passage is detected and about 8 words remain at each end; exact duplicate documents become empty.
    Returns ``doc_id``, the remaining ``text``, ``n_chunks``, the ``removed`` spans (code point offsets into the
    original, end exclusive), their total length ``removed_chars``, and ``repeated_chars``, which also counts
    first occurrences. Every chunk in a run occurs earlier in the corpus, but not necessarily contiguously.

    Returns one row per input row, so empty input gives empty output. Null text is treated as empty. Null ids
    sort last, and rows with the same id are not deduplicated against each other. Very long texts are chunked
    in full. Only ``doc_id`` and ``text`` are read.
    """
    keyed_docs = docs.select(
        col("doc_id").cast("bigint"),
        text_or_empty(),
        coalesce("doc_id", lit(_MAX_INT64)).alias("turn"),
        xxhash64("doc_id", "text").alias("handle"),
    )

    def compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            chunks = chunk_texts(batch["text"], radius)
            digests = to_list_array(
                chunks.digests, np.bincount(chunks.rows, minlength=len(batch))
            )
            yield pa.record_batch(
                {"handle": batch["handle"], "turn": batch["turn"], "digests": digests}
            )

    def deduplicate_texts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            yield _remove_duplicate_chunks(
                batch, chunk_texts(batch["text"], radius), min_bytes
            )

    with temporary_tables(docs.sparkSession) as materialize_result:
        doc_digests = materialize(
            keyed_docs.mapInArrow(
                compute_digests, "handle bigint, turn bigint, digests array<bigint>"
            )
        )
        chunks = doc_digests.select(
            "handle", "turn", explode(array_distinct("digests")).alias("digest")
        )
        digest_stats = chunks.groupBy("digest").agg(
            F.min("turn").alias("first"),
            F.max("turn").alias("last"),
            count("*").alias("count"),
        )
        shared_digests = digest_stats.where(col("first") < col("last")).drop("last")
        matches = skew_aware_join(
            chunks.drop("turn"), shared_digests, "digest", spread_by="handle"
        )
        matches = materialize_result(
            matches.groupBy("handle").agg(
                collect_set(struct("digest", "first")).alias("shared")
            )
        )
    return lookup_join(keyed_docs, matches, ["handle"]).mapInArrow(
        deduplicate_texts, _RESULT_SCHEMA
    )


def _remove_duplicate_chunks(
    batch: pa.RecordBatch, chunks: Chunks, min_bytes: int
) -> pa.RecordBatch:
    is_duplicate, is_repeated = _flag_duplicate_chunks(batch, chunks)
    removed_mask = _long_run_mask(chunks, is_duplicate, min_bytes)
    repeated_mask = _long_run_mask(chunks, is_repeated, min_bytes)

    def sum_per_doc(values: np.ndarray) -> np.ndarray:
        return np.bincount(chunks.rows, values, len(batch)).astype(np.int64)

    chunk_bytes = np.diff(chunks.cuts)
    char_offsets = chunks.cuts - np.searchsorted(
        np.flatnonzero(chunks.data & 0xC0 == 0x80), chunks.cuts
    )
    chunk_chars = np.diff(char_offsets)
    doc_starts = sizes_to_offsets(sum_per_doc(chunk_chars))[chunks.rows]
    is_run_start = _run_start_mask(chunks.rows, removed_mask)
    is_run_end = _run_start_mask(chunks.rows[::-1], removed_mask[::-1])[::-1]
    span_bounds = (char_offsets[:-1] - doc_starts)[is_run_start], (
        char_offsets[1:] - doc_starts
    )[is_run_end]
    deduped_texts = bytes_to_texts(
        chunks.data[np.repeat(~removed_mask, chunk_bytes)],
        sizes_to_offsets(sum_per_doc(chunk_bytes * ~removed_mask)),
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "text": deduped_texts.cast(batch["text"].type),
            "n_chunks": sum_per_doc(np.ones(len(chunk_bytes))),
            "repeated_chars": sum_per_doc(chunk_chars * repeated_mask),
            "removed_chars": sum_per_doc(chunk_chars * removed_mask),
            "removed": to_list_array(
                pa.StructArray.from_arrays(span_bounds, ["start", "end"]),
                sum_per_doc(is_run_start),
            ),
        }
    )


def _flag_duplicate_chunks(
    batch: pa.RecordBatch, chunks: Chunks
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: chunks that occur earlier in the corpus, and chunks that occur anywhere else in it."""
    shared_digests = batch["shared"].flatten()
    first_doc_ids = shared_digests.field("first").take(
        pc.index_in(chunks.digests, shared_digests.field("digest"))
    )
    is_repeated = first_doc_ids.is_valid().to_numpy(zero_copy_only=False)
    is_duplicate = (
        first_doc_ids.fill_null(_MAX_INT64).to_numpy()
        < batch["turn"].to_numpy()[chunks.rows]
    )

    order = np.argsort(chunks.digests, kind="stable")
    repeats_in_doc = (np.diff(chunks.digests[order]) == 0) & (
        np.diff(chunks.rows[order]) == 0
    )
    is_duplicate[order[1:][repeats_in_doc]] = True
    is_repeated[order[:-1][repeats_in_doc]] = True
    return is_duplicate, is_repeated | is_duplicate


def _run_start_mask(row_indices: np.ndarray, mask: np.ndarray) -> np.ndarray:
    is_run_start = mask.copy()
    is_run_start[1:] &= ~mask[:-1] | (row_indices[1:] != row_indices[:-1])
    return is_run_start


def _long_run_mask(chunks: Chunks, mask: np.ndarray, min_bytes: int) -> np.ndarray:
    run_ids = np.cumsum(_run_start_mask(chunks.rows, mask))
    return mask & (
        np.bincount(run_ids, np.diff(chunks.cuts) * mask)[run_ids] >= min_bytes
    )
