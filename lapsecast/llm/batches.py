"""Helpers for processing Arrow batches of text within a task, using bounded memory."""

import ctypes
import inspect
import string
import sys
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import wraps
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import SparkSession

BATCH_BYTES = 4 << 20
_MIN_ROW_BYTES = 64
_SMALL_GROUP_BYTES = 1 << 20

_UPPER = string.ascii_uppercase.encode()
_LOWER = string.ascii_lowercase.encode()
_NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())
# Translation tables for split_words. Both lowercase A-Z and split on ASCII whitespace; the second also on punctuation.
WHITESPACE_SPLIT_TABLE = bytes.maketrans(_UPPER, _LOWER)
PUNCTUATION_SPLIT_TABLE = bytes.maketrans(
    _UPPER + _NOT_ALPHANUMERIC, _LOWER + b" " * len(_NOT_ALPHANUMERIC)
)
# Splits on ASCII whitespace and preserves case.
IDENTITY_TABLE = bytes(range(256))


class TokenizedTexts(NamedTuple):
    """The dictionary-encoded words of a batch, in order, each with its ``vocabulary`` index and source row index."""

    vocabulary: pa.Array
    codes: np.ndarray
    rows: np.ndarray


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch],
    max_bytes: int = BATCH_BYTES,
    min_row_bytes: int = _MIN_ROW_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows, emitting a batch as soon as its ``text`` reaches ``max_bytes``. Texts are never split.

    Each row counts as at least ``min_row_bytes``, which also limits the number of rows per batch.
    """
    buffered, remaining_bytes = [], max_bytes
    for batch in batches:
        sizes = np.maximum(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy(), min_row_bytes
        )
        offsets, start = sizes_to_offsets(sizes), 0
        while start < len(batch):
            stop = min(
                len(batch), np.searchsorted(offsets, offsets[start] + remaining_bytes)
            )
            buffered.append(batch.slice(start, stop - start))
            remaining_bytes = remaining_bytes - (offsets[stop] - offsets[start])
            start = stop
            if remaining_bytes <= 0:
                yield pa.concat_batches(buffered)
                buffered, remaining_bytes = [], max_bytes
    if buffered:
        yield pa.concat_batches(buffered)


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit Arrow batches sent to Python to :data:`BATCH_BYTES`, rather than thousands of texts each."""
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    previous_value = spark.conf.get(config_key)
    spark.conf.set(config_key, BATCH_BYTES)
    try:
        yield
    finally:
        spark.conf.set(config_key, previous_value)


def frees_memory(task: Callable) -> Callable:
    """Decorate a partition generator or grouped function to release unused memory to the OS when it finishes.

    Python workers are reused across tasks. Without this, they retain their peak memory while the executor JVM
    needs it for the next stage.
    """

    def release_memory() -> None:
        pa.default_memory_pool().release_unused()
        if sys.platform == "linux" and (
            malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
        ):
            malloc_trim(0)

    @wraps(task)
    def group_wrapper(*tables: pa.Table) -> pa.Table:
        result = task(*tables)
        if sum(table.get_total_buffer_size() for table in tables) > _SMALL_GROUP_BYTES:
            release_memory()
        return result

    @wraps(task)
    def partition_wrapper(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from task(batches)
        release_memory()

    wrapper = partition_wrapper if inspect.isgeneratorfunction(task) else group_wrapper
    wrapper.__signature__ = inspect.signature(task)
    return wrapper


def texts_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the texts and their boundary offsets. Nulls are treated as empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def bytes_to_texts(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build a string array from bytes and offsets; the inverse of :func:`texts_to_bytes`."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given sizes."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of ``sizes`` with a leading 0."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def split_words(texts: pa.Array, translation_table: bytes) -> TokenizedTexts:
    """Tokenize texts using :data:`WHITESPACE_SPLIT_TABLE`, :data:`PUNCTUATION_SPLIT_TABLE` or :data:`IDENTITY_TABLE`."""
    data, offsets = texts_to_bytes(texts)
    word_lists = pc.ascii_split_whitespace(
        bytes_to_texts(data.tobytes().translate(translation_table), offsets)
    )
    is_word = pc.greater(pc.binary_length(word_lists.flatten()), 0)
    encoded = word_lists.flatten().filter(is_word).dictionary_encode()
    row_indices = word_lists.value_parent_indices().filter(is_word)
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy(), row_indices.to_numpy()
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each string."""
    byte_strings = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64, len(strings)
    )


def expand_ranges(
    starts: np.ndarray, sizes: np.ndarray, batch_size: int = 1 << 17
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Expand ranges into arrays of (range indices, positions), in batches of about ``batch_size`` positions."""
    offsets, lo = sizes_to_offsets(sizes), 0
    while lo < len(sizes):
        hi = min(len(sizes), np.searchsorted(offsets, offsets[lo] + batch_size))
        shifts = np.repeat(starts[lo:hi] - offsets[lo:hi], sizes[lo:hi])
        yield np.repeat(np.arange(lo, hi), sizes[lo:hi]), shifts + np.arange(
            offsets[lo], offsets[hi]
        )
        lo = hi
