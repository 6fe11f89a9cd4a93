"""Detect and collapse periodic runs: word sequences of any length that repeat consecutively.

Testing every period would take quadratic time. String synchronising sets (Kempa and Kociumaka, 2019) find
all runs in one pass per scale t = 4, 8, 16, ... instead:

1. Hash every window of t words. A position is selected if, among the windows within its next 2t words, the
   first or the last has the minimum hash. Selection depends only on those 2t words, so it is consistent
   wherever they recur. About 2 / t of all positions are selected.
2. The distance from a selected position to the next one with the same 2t words is a candidate period. A run of
   four repeats with a period from t to 2t - 1 always contains such a pair, at exactly its smallest period.
3. Verify and extend the candidates by comparing the actual words.

Highly periodic windows (period at most t / 4) would all be selected, so they are excluded. They lie in runs
that have already been found: either at a smaller scale or, for periods 1 to 3, which no scale covers, by
comparing the text with a shifted copy of itself.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, lit, when
from pyspark.sql.types import StructType

from lapsecast.llm.batches import (
    IDENTITY_TABLE,
    to_list_array,
    rebatch_by_text_size,
    expand_ranges,
    frees_memory,
    split_words,
)

RUN_SCHEMA = "struct<start bigint, length bigint, period bigint>"

_MIN_REPEATS = 4
_INITIAL_SCALE = 4
_EXCLUDED_HASH = np.iinfo(np.uint64).max
_BATCH_BYTES = 1 << 20


def collapse_runs(
    docs: DataFrame, min_repeats: int = 4, min_words: int = 6
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``runs`` (sorted by start and period) and the ``collapsed`` text for each row.

    Words are split on ASCII whitespace and compared without normalisation. A run is a maximal periodic span
    with at least ``min_repeats`` repeats of its smallest ``period`` and at least ``min_words`` words; ``start``
    is a zero-based word offset. Overlapping and nested runs are all reported. The collapsed text drops every
    word after the first period of any run and joins the remaining words with single spaces.

    Each input row produces one output row, including duplicates and rows with a null id. Null or empty text has
    no runs and collapses to an empty string. Long texts are processed in full, using memory proportional to
    their word count. Empty input returns no rows. Only ``doc_id`` and ``text`` are read.
    """
    if min_repeats < _MIN_REPEATS:
        raise ValueError(
            f"only runs of at least {_MIN_REPEATS} repeats are sure to be found"
        )

    @frees_memory
    def collapse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, _BATCH_BYTES):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    **_collapse_batch(batch["text"], min_repeats, min_words),
                }
            )

    texts = docs.select("doc_id", "text")
    result_fields = StructType.fromDDL(
        f"n_words bigint, runs array<{RUN_SCHEMA}>, collapsed string"
    )
    return texts.mapInArrow(
        collapse_batches, StructType([texts.schema[0], *result_fields])
    )


def most_repeated_run(runs: Column) -> Column:
    """Return the first run with the highest length-to-period ratio (compared exactly), or null if there are no runs."""

    def pick_more_repeated(best: Column, run: Column) -> Column:
        return when(
            run["length"] * best["period"] <= best["length"] * run["period"], best
        ).otherwise(run)

    return aggregate(runs, lit(None).cast(RUN_SCHEMA), pick_more_repeated)


def _collapse_batch(
    texts: pa.Array, min_repeats: int, min_words: int
) -> dict[str, pa.Array]:
    words = split_words(texts, IDENTITY_TABLE)
    word_counts = np.bincount(words.rows, minlength=len(texts))
    # Concatenate the texts, ending each with a unique sentinel so that runs cannot cross text boundaries.
    symbol_rows = np.repeat(np.arange(len(texts)), word_counts + 1)
    word_positions = np.arange(len(words.rows)) + words.rows
    symbols = len(words.vocabulary) + symbol_rows
    symbols[word_positions] = words.codes

    runs = _find_runs(symbols, word_counts[symbol_rows])
    runs = runs[:, runs[1] >= np.maximum(min_words, min_repeats * runs[2])]
    starts, lengths, periods = runs[:, np.lexsort((runs[2], runs[0]))]
    run_rows = symbol_rows[starts]
    fields = {
        "start": starts - np.searchsorted(symbol_rows, run_rows),
        "length": lengths,
        "period": periods,
    }
    runs_per_row = np.bincount(run_rows, minlength=len(texts))
    run_lists = to_list_array(
        pa.StructArray.from_arrays(fields.values(), list(fields)), runs_per_row
    )

    keep_mask = ~_range_mask(starts + periods, starts + lengths, len(symbols))[
        word_positions
    ]
    kept_words = to_list_array(
        words.vocabulary.take(words.codes[keep_mask]),
        np.bincount(words.rows[keep_mask], minlength=len(texts)),
    )
    collapsed = pc.binary_join(kept_words, pa.scalar(" ", words.vocabulary.type)).cast(
        pa.string()
    )
    return {"n_words": pa.array(word_counts), "runs": run_lists, "collapsed": collapsed}


def _find_runs(symbols: np.ndarray, text_sizes: np.ndarray) -> np.ndarray:
    """Return all runs of at least four repeats as a 3 x N array of starts, lengths and periods."""
    runs = np.hstack(
        [
            _find_short_period_runs(symbols, period)
            for period in range(1, _INITIAL_SCALE)
        ]
    )
    positions = np.arange(len(symbols))
    hashes = _splitmix64_finalize(symbols.astype(np.uint64) + 1)
    scale = 1
    while scale < _INITIAL_SCALE:
        hashes = _double_window_hashes(hashes, scale)
        scale = 2 * scale
    while (is_long_enough := text_sizes[positions] >= _MIN_REPEATS * scale).any():
        positions = positions[is_long_enough]
        hashes = hashes[is_long_enough]
        starts, lengths, _ = runs[
            :, (runs[1] >= scale) & (_MIN_REPEATS * runs[2] <= scale)
        ]
        is_periodic = _range_mask(
            *np.searchsorted(positions, [starts, starts + lengths - scale + 1]),
            len(positions),
        )
        selected = synchronising_set(
            np.where(is_periodic, _EXCLUDED_HASH, hashes), scale
        )
        hashes = _double_window_hashes(hashes, scale)
        candidates = _find_candidates(positions[selected], hashes[selected], scale)
        runs = np.hstack([runs, *_verify_candidates(symbols, *candidates, scale)])
        scale = 2 * scale
    return runs


def synchronising_set(hashes: np.ndarray, scale: int) -> np.ndarray:
    """Return the positions i where the minimum of window hashes i to i + ``scale`` occurs at either endpoint."""
    sliding_min, width = hashes, 1
    while width < scale:
        sliding_min = np.minimum(sliding_min[:-width], sliding_min[width:])
        width = 2 * width
    endpoint_min = np.minimum(hashes[:-scale], hashes[scale:])
    return np.flatnonzero(
        (endpoint_min <= sliding_min[:-1]) & (endpoint_min != _EXCLUDED_HASH)
    )


def _find_candidates(
    selected: np.ndarray, context_hashes: np.ndarray, scale: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return positions whose context next recurs at this scale and their distances, sorted by (distance, position)."""
    order = np.argsort(context_hashes, kind="stable")
    positions = selected[order][:-1]
    distances = np.diff(selected[order])
    is_candidate = (
        (np.diff(context_hashes[order]) == 0)
        & (distances >= scale)
        & (distances < 2 * scale)
    )
    order = np.lexsort((positions[is_candidate], distances[is_candidate]))
    return positions[is_candidate][order], distances[is_candidate][order]


def _verify_candidates(
    symbols: np.ndarray, positions: np.ndarray, periods: np.ndarray, scale: int
) -> Iterator[np.ndarray]:
    """Verify each chain of consecutive candidates once and yield the confirmed runs.

    Consecutive candidates within a run are at most one period apart. The first lies less than one period after
    the start of the run, and the context of the last ends less than two periods before the end of the run.
    """
    is_first = (np.diff(periods, prepend=0) != 0) | (
        np.diff(positions, prepend=0) > periods
    )
    is_last = np.roll(is_first, -1)
    periods = periods[is_first]
    last_index = len(symbols) - 1
    lows = np.maximum(positions[is_first] - periods, 0)
    highs = np.minimum(positions[is_last] + 2 * scale + periods, last_index - periods)
    for chain_ids, indices in expand_ranges(lows, highs - lows + 1):
        starts, ends = _find_true_ranges(
            (symbols[indices] == symbols[indices + periods[chain_ids]])
            & (indices < highs[chain_ids])
        )
        yield _filter_by_min_repeats(
            indices[starts], ends - starts, periods[chain_ids[starts]]
        )


def _find_short_period_runs(symbols: np.ndarray, period: int) -> np.ndarray:
    """Find runs with a given period of at most 3, which is their smallest period unless all their words are equal."""
    starts, ends = _find_true_ranges(symbols[:-period] == symbols[period:])
    runs = _filter_by_min_repeats(starts, ends - starts, np.full(len(starts), period))
    first_periods = symbols[runs[0, :, None] + np.arange(period)]
    return runs[:, (period == 1) | (np.ptp(first_periods, axis=1) > 0)]


def _filter_by_min_repeats(
    starts: np.ndarray, match_lengths: np.ndarray, periods: np.ndarray
) -> np.ndarray:
    """Return the runs with enough repeats, given spans where ``match_lengths`` words recur one period later."""
    return np.stack([starts, match_lengths + periods, periods])[
        :, match_lengths + periods >= _MIN_REPEATS * periods
    ]


def _find_true_ranges(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end of each contiguous range of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def _range_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking the positions covered by any range."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:size]
        > 0
    )


def _double_window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return hashes for windows of twice the width. Windows that wrap around contain an end-of-text sentinel."""
    return _splitmix64_finalize(
        hashes * np.uint64(0x9E3779B97F4A7C15) + np.roll(hashes, -width)
    )


def _splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
