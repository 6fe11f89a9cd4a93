"""Build a sparse incidence matrix of distinct texts by word n-grams, pruning n-grams unique to one text.

Most n-grams occur only once in a corpus and cannot contribute to an overlap. To find the shared ones without
shuffling one row per n-gram, each shard of texts sends packed counts to n-gram hash buckets, and each bucket
returns the totals greater than 1. A frequent n-gram therefore costs one entry per shard. Only 32 hash bits are
sent besides the bucket ID. A collision overestimates an n-gram's frequency but never causes a missed match.
"""

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, explode, lit, pmod

from lapsecast.llm.batches import (
    WHITESPACE_SPLIT_TABLE,
    to_list_array,
    frees_memory,
    hash_strings,
    sizes_to_offsets,
    split_words,
)
from lapsecast.llm.corpus import digest, text_or_empty
from lapsecast.session import get_shuffle_partitions

SHARD_BYTES = 4 << 20
_SHARDS_PER_BUCKET = 3
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_COUNTS_SCHEMA = "shard int, bucket int, keys binary, counts binary"
_INCIDENCE_SCHEMA = (
    "text_key binary, size bigint, shingles array<bigint>, prefix bigint, family bigint"
)


def build_incidence_rows(
    docs: DataFrame, text_bytes: int, ngram: int, threshold: Fraction
) -> DataFrame:
    """Return one row per distinct text with its ``text_key``, shingle set ``size`` and shared ``shingles``.

    Shingles are sorted by ascending frequency for prefix filtering: any two texts that meet the threshold share
    a shingle within the first ``prefix`` entries of each. A text with too few shared shingles to meet it gets
    a prefix of 0 and an empty list. ``family`` is a locality key that near-duplicates tend to share.
    """
    shuffle_partitions = get_shuffle_partitions(docs.sparkSession)
    num_shards = max(shuffle_partitions, math.ceil(text_bytes / SHARD_BYTES))
    num_buckets = max(shuffle_partitions, num_shards // _SHARDS_PER_BUCKET)

    @frees_memory
    def count_shingles(texts: pa.Table) -> pa.Table:
        shingles, _ = shingle_sets(texts["text"].combine_chunks(), ngram)
        keys, counts = np.unique(
            _bucketed_keys(shingles, num_buckets), return_counts=True
        )
        bucket_ids, sizes = np.unique(keys >> np.uint64(32), return_counts=True)
        return _pack_messages(
            np.full(len(bucket_ids), texts["shard"][0].as_py()),
            bucket_ids,
            keys,
            counts,
            sizes,
        )

    @frees_memory
    def build_shard_rows(texts: pa.Table, shared_counts: pa.Table) -> pa.Table:
        shingles, sizes = shingle_sets(texts["text"].combine_chunks(), ngram)
        keys, totals, message_indices = _unpack_messages(shared_counts)
        shared_keys = (
            shared_counts["bucket"].to_numpy().astype(np.uint64)[message_indices]
            << np.uint64(32)
        ) | keys
        key_indices = pc.index_in(
            _bucketed_keys(shingles, num_buckets), pa.array(shared_keys)
        )
        frequencies = pa.array(totals).take(key_indices).fill_null(1).to_numpy()
        return pa.table(
            {
                "text_key": texts["text_key"],
                **_build_pruned_rows(shingles, frequencies, sizes, threshold),
            }
        )

    # collect_set deduplicates each shard's texts before the shuffle, and both passes reuse that shuffle.
    by_shard = docs.select(text_or_empty()).groupBy(
        pmod(F.hash("text"), lit(num_shards)).alias("shard")
    )
    distinct_texts = by_shard.agg(collect_set("text").alias("texts")).select(
        "shard", explode("texts").alias("text")
    )
    shared_counts = (
        distinct_texts.groupBy("shard")
        .applyInArrow(count_shingles, _COUNTS_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(_aggregate_shared_counts, _COUNTS_SCHEMA)
    )
    keyed_texts = distinct_texts.withColumn("text_key", digest(col("text")))
    return (
        keyed_texts.groupBy("shard")
        .cogroup(shared_counts.groupBy("shard"))
        .applyInArrow(build_shard_rows, _INCIDENCE_SCHEMA)
    )


def shingle_sets(texts: pa.Array, ngram: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of each text's distinct shingles as one flat array, and the count per text."""
    words = split_words(texts, WHITESPACE_SPLIT_TABLE)
    word_counts = np.bincount(words.rows, minlength=len(texts))
    # Zero-pad each text so that a non-empty text with fewer than ngram words still produces one shingle.
    starts = sizes_to_offsets(word_counts + ngram)
    padded = np.zeros(starts[-1] + ngram, np.uint64)
    padded[np.arange(len(words.rows)) + words.rows * ngram] = hash_strings(
        words.vocabulary
    )[words.codes]
    hashes = np.zeros(starts[-1], np.uint64)
    for offset in range(ngram):
        hashes = (hashes + padded[offset : offset + len(hashes)]) * _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(29)

    hash_sets = []
    for start, word_count in zip(starts, word_counts):
        text_hashes = np.sort(
            hashes[start : start + max(word_count - ngram + 1, min(word_count, 1))]
        )
        hash_sets.append(
            np.concatenate(
                [text_hashes[:1], text_hashes[1:][text_hashes[1:] != text_hashes[:-1]]]
            )
        )
    return np.concatenate(hash_sets), np.array(
        [len(hash_set) for hash_set in hash_sets], np.int64
    )


def _bucketed_keys(shingles: np.ndarray, num_buckets: int) -> np.ndarray:
    """Build 64-bit keys with the bucket ID in the high 32 bits and the shingle hash's low 32 bits in the rest."""
    shift = np.uint64(32)
    return ((shingles >> shift) * np.uint64(num_buckets) >> shift << shift) | (
        shingles << shift >> shift
    )


def _pack_messages(
    shard_ids: np.ndarray,
    bucket_ids: np.ndarray,
    keys: np.ndarray,
    counts: np.ndarray,
    sizes: np.ndarray,
) -> pa.Table:
    """Pack keys and counts as uint32 into one row per non-empty (shard, bucket) pair, with ``sizes`` entries each."""

    def pack_uint32(values: np.ndarray) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer((4 * sizes_to_offsets(sizes)).astype(np.int32)),
            pa.py_buffer(values.astype(np.uint32)),
        ]
        return pa.Array.from_buffers(pa.binary(), len(sizes), buffers)

    routing_columns = {
        "shard": shard_ids.astype(np.int32),
        "bucket": bucket_ids.astype(np.int32),
    }
    payload_columns = {
        "keys": pack_uint32(keys),
        "counts": pack_uint32(np.minimum(counts, 2**32 - 1)),
    }
    return pa.table(routing_columns | payload_columns).filter(sizes > 0)


def _unpack_messages(messages: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the flattened keys and counts of all messages, and the source message index of each entry."""
    keys, counts = (
        np.frombuffer(b"".join(messages[name].to_numpy()), np.uint32)
        for name in ("keys", "counts")
    )
    sizes = pc.binary_length(messages["keys"]).to_numpy() // 4
    return keys, counts.astype(np.int64), np.repeat(np.arange(len(messages)), sizes)


@frees_memory
def _aggregate_shared_counts(tallies: pa.Table) -> pa.Table:
    keys, counts, message_indices = _unpack_messages(tallies)
    key_indices = pa.array(keys).dictionary_encode().indices.to_numpy()
    totals = np.bincount(key_indices, counts).astype(np.int64)[key_indices]
    is_shared = totals > 1
    sizes = np.bincount(message_indices[is_shared], minlength=len(tallies))
    return _pack_messages(
        tallies["shard"].to_numpy(),
        tallies["bucket"].to_numpy(),
        keys[is_shared],
        totals[is_shared],
        sizes,
    )


def _build_pruned_rows(
    shingles: np.ndarray,
    frequencies: np.ndarray,
    sizes: np.ndarray,
    threshold: Fraction,
) -> dict:
    """Drop unshared shingles, sort the rest by frequency, and compute each text's prefix length and family.

    A match requires an overlap of at least ``threshold * size``, which determines the prefix length.
    """
    offsets = sizes_to_offsets(frequencies > 1)[sizes_to_offsets(sizes)]
    shingles = shingles[frequencies > 1].view(np.int64)
    frequencies = frequencies[frequencies > 1]
    min_overlap = np.maximum(
        -(-sizes * threshold.numerator // threshold.denominator), 1
    )
    prefix_lengths = np.maximum(np.diff(offsets) - min_overlap + 1, 0)
    families = np.zeros(len(sizes), np.int64)
    sorted_shingles = [shingles[:0]]
    for row in np.flatnonzero(prefix_lengths):
        order = offsets[row] + np.argsort(
            frequencies[offsets[row] : offsets[row + 1]], kind="stable"
        )
        sorted_shingles.append(shingles[order])
        families[row] = _locality_key(
            shingles[order], frequencies[order], prefix_lengths[row]
        )
    shingle_lists = to_list_array(
        np.concatenate(sorted_shingles), np.diff(offsets) * (prefix_lengths > 0)
    )
    return {
        "size": sizes,
        "shingles": shingle_lists,
        "prefix": prefix_lengths,
        "family": families,
    }


def _locality_key(
    shingles: np.ndarray, frequencies: np.ndarray, prefix_length: int
) -> int:
    """Return the minimum hash among shingles whose frequency is close to the text's estimated candidate count.

    Rarer shingles come from edits and would split a group of near-duplicates. More frequent ones are boilerplate
    and would group unrelated texts. The choice affects only performance, not correctness.
    """
    estimated_candidates = min(
        frequencies[len(frequencies) // 2], frequencies[:prefix_length].sum()
    )
    target_frequency = frequencies[
        np.searchsorted(frequencies, estimated_candidates, "right") - 1
    ]
    return shingles[
        (2 * frequencies >= target_frequency) & (frequencies <= 2 * target_frequency)
    ].min()
