"""Content-defined chunking with a gear rolling hash.

A chunk boundary is placed wherever the hash of the preceding 16 bytes is the maximum within ``radius`` bytes
on both sides. Boundaries depend only on local content, so an insertion affects only nearby boundaries, and
a passage is chunked the same way wherever it appears. The average chunk size is twice the radius. Word starts
take priority over other positions, and multi-byte characters are never split. Text that repeats within the
radius is split at every repetition that starts a word. Where the content yields no boundary, as in a long
separator line, one is forced every ``16 * radius`` bytes.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from lapsecast.llm.batches import bytes_to_texts, hash_strings, texts_to_bytes

GEAR_WINDOW_BYTES = 16
RADII_PER_FORCED_CUT = 16
GEAR_TABLE = np.array(
    [xxhash.xxh32_intdigest(bytes([byte])) >> 16 for byte in range(256)], np.uint16
)
_WORD_START_FLAG = np.uint16(1 << 15)


class Chunks(NamedTuple):
    """Concatenated text bytes, the chunk boundary offsets (``cuts``), and each chunk's row index and 64-bit hash."""

    data: np.ndarray
    cuts: np.ndarray
    rows: np.ndarray
    digests: np.ndarray


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute the 16-bit hash ``(state << 1) + GEAR_TABLE[byte]`` after each byte, doubling the window each pass."""
    hashes, window_size = GEAR_TABLE[data], 1
    while window_size < GEAR_WINDOW_BYTES:
        hashes[window_size:] += hashes[:-window_size] << window_size
        window_size *= 2
    return hashes


def chunk_texts(texts: pa.Array, radius: int) -> Chunks:
    """Chunk each text independently. Null and empty texts produce no chunks."""
    data, offsets = texts_to_bytes(texts)
    # Pad with zero bytes between texts so that hashes and comparisons never cross into an adjacent text.
    padding = max(GEAR_WINDOW_BYTES, radius)
    run_lengths = np.column_stack(
        [np.full(len(offsets), padding), np.append(np.diff(offsets), 0)]
    ).ravel()
    is_text = np.repeat(np.tile([False, True], len(offsets)), run_lengths)
    padded = np.zeros(len(is_text), np.uint8)
    padded[is_text] = data

    scores = np.zeros(len(padded), np.uint16)
    is_blank = padded <= ord(" ")
    scores[1:] = (gear_hashes(padded[:-1]) >> 1) | (
        (is_blank[:-1] & ~is_blank[1:]) * _WORD_START_FLAG
    )
    scores *= is_text & (padded & 0xC0 != 0x80)
    rolling_max = _forward_rolling_max(scores, radius)
    is_cut = np.zeros(len(padded), bool)
    center = scores[radius:-1]
    left_max = rolling_max[: len(center)]
    right_max = rolling_max[radius + 1 :]
    is_cut[radius:-1] = (
        (center > left_max) | ((center == left_max) & (center >= _WORD_START_FLAG))
    ) & (center >= right_max)

    is_cut = np.append(is_cut[is_text], True)
    is_cut[offsets] = True
    cuts = _add_forced_cuts(np.flatnonzero(is_cut), data, RADII_PER_FORCED_CUT * radius)
    row_indices = np.searchsorted(offsets, cuts[:-1], "right") - 1
    return Chunks(
        data, cuts, row_indices, hash_strings(bytes_to_texts(data, cuts)).view(np.int64)
    )


def _add_forced_cuts(cuts: np.ndarray, data: np.ndarray, interval: int) -> np.ndarray:
    """Split oversized chunks every ``interval`` bytes, moving each new cut back to a UTF-8 character boundary."""
    oversized = np.flatnonzero(np.diff(cuts) > interval)
    if not oversized.size:
        return cuts
    forced_cuts = np.concatenate(
        [np.arange(cuts[i] + interval, cuts[i + 1], interval) for i in oversized]
    )
    for _ in range(3):
        forced_cuts -= data[forced_cuts] & 0xC0 == 0x80
    return np.union1d(cuts, forced_cuts)


def _forward_rolling_max(values: np.ndarray, width: int) -> np.ndarray:
    """Compute the maximum over the window of ``width`` values starting at each position."""
    maxima, window_size = values.copy(), 1
    while window_size < width:
        step = min(window_size, width - window_size)
        maxima[:-step] = np.maximum(maxima[:-step], maxima[step:])
        window_size += step
    return maxima
