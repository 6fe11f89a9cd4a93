"""Vectorized fuzzy matching within a task: find the most similar entry in one block for each of many names.

The Ratcliff/Obershelp ratio is twice the number of matched characters divided by the combined length. Candidate
pairs are pruned by three upper bounds on the matched characters, each tighter and more expensive than the last:
the characters remaining in both texts, their character overlap, and their longest common subsequence (LCS).
The exact ratio is computed only for pairs that pass all three.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SEARCH_COUNTERS = ("postings_read", "pairs_tried")

_PAIRS_PER_BATCH = 1 << 20
_CELLS_PER_BATCH = 1 << 21
_WORD_BITS = 64
_CODE_POINT_BITS = 21
# The LCS bound compares code points modulo this value. Collisions can only raise the bound, so it stays valid.
_CHAR_BUCKETS = 128


class _EncodedTexts:
    """Texts stored as a flat array of code points. Each is terminated by the sentinel ``end``, which never matches."""

    def __init__(self, texts: pa.ChunkedArray, end: int):
        self.lengths = pc.utf8_length(texts).to_numpy().astype(np.int64)
        self.starts = np.cumsum(self.lengths + 1) - self.lengths - 1
        self.codes = np.frombuffer(
            "\0".join([*texts.to_pylist(), ""]).encode("utf-32-le"), "<i4"
        ).astype(np.int64)
        self.codes[self.starts + self.lengths] = end


class EntryBlock:
    """A block of postings for one token in a :class:`CharacterIndex`, or the first postings of an entire short list."""

    def __init__(self, postings: pa.Table):
        postings = postings.sort_by([("_length", "ascending"), ("_place", "ascending")])
        self._entries = postings["entry"]
        self._texts = _EncodedTexts(postings["entry"], end=-2)
        self._order = self._texts.lengths << 32 | postings["_place"].to_numpy()
        self._masks = postings["_mask"].to_numpy().view(np.uint64)
        self._rare = postings["_rare"].to_numpy()
        self._alphabetical = pc.rank(self._entries).to_numpy()

        entry_idx, offsets = _expand_ranges(self._texts.starts, self._texts.lengths)
        codes = self._texts.codes[offsets]
        bit_positions = (offsets - self._texts.starts[entry_idx]).astype(np.uint64)
        char_order = np.argsort(entry_idx << _CODE_POINT_BITS | codes, kind="stable")
        self._characters = (entry_idx << _CODE_POINT_BITS | codes)[char_order]
        self._offsets = offsets[char_order]
        self._bits = np.zeros(len(postings) * _CHAR_BUCKETS, np.uint64)
        np.bitwise_or.at(
            self._bits,
            codes % _CHAR_BUCKETS * len(postings) + entry_idx,
            (bit_positions < _WORD_BITS) << bit_positions,
        )

    def best_for(self, probes: pa.Table, columns: list[str]) -> pa.Table:
        """Return each probe's ``columns`` with its best ``entry``, ``similarity`` and :data:`SEARCH_COUNTERS`.

        A probe's input ``similarity`` is its match threshold. If no entry reaches it, that value is returned
        unchanged with a null entry.
        """
        probes = probes.sort_by([("_length", "descending")])
        batch_size = max(1, _PAIRS_PER_BATCH // max(1, len(self._entries)))
        batch_results = [
            self._search(probes.slice(start, batch_size))
            for start in range(0, max(1, len(probes)), batch_size)
        ]
        best_entries, similarities, *counters = map(np.concatenate, zip(*batch_results))
        match_columns = {
            "entry": self._entries.take(pa.array(best_entries, mask=best_entries < 0)),
            "similarity": similarities,
        }
        return pa.table(
            {
                **{name: probes[name] for name in columns},
                **match_columns,
                **dict(zip(SEARCH_COUNTERS, counters)),
            }
        )

    def _search(self, probes: pa.Table) -> tuple[np.ndarray, ...]:
        names = _EncodedTexts(probes["name"], end=-1)
        best_ratios = probes["similarity"].to_numpy().copy()
        name_idx, entry_idx, overlap, postings_read = self._candidates(
            probes, names.lengths, best_ratios
        )
        total_lengths = names.lengths[name_idx] + self._texts.lengths[entry_idx]
        ratios = np.full(len(name_idx), -1.0)
        pairs_tried = np.zeros(len(best_ratios), np.int64)
        for pairs in _iter_candidates_best_first(
            np.arange(len(name_idx)),
            name_idx,
            2.0 * overlap / total_lengths,
            best_ratios,
            margin=0.12,
        ):
            pairs_tried += np.bincount(name_idx[pairs], minlength=len(best_ratios))
            upper_bounds = (
                2.0
                * self._subsequences(names, name_idx[pairs], entry_idx[pairs])
                / total_lengths[pairs]
            )
            for candidates in _iter_candidates_best_first(
                pairs, name_idx[pairs], upper_bounds, best_ratios, margin=0.02
            ):
                for batch in _batch_pairs(
                    candidates, total_lengths[candidates] ** 2 // 4
                ):
                    ratios[batch] = (
                        2.0
                        * self._matched(names, name_idx[batch], entry_idx[batch])
                        / total_lengths[batch]
                    )
                    np.maximum.at(best_ratios, name_idx[batch], ratios[batch])

        best_pairs = np.flatnonzero(ratios == best_ratios[name_idx])
        best_pairs = best_pairs[np.argsort(self._alphabetical[entry_idx[best_pairs]])]
        best_entries, (matched_names, first_idx) = np.full(
            len(best_ratios), -1
        ), np.unique(name_idx[best_pairs], return_index=True)
        best_entries[matched_names] = entry_idx[best_pairs[first_idx]]
        return best_entries, best_ratios, postings_read, pairs_tried

    def _candidates(
        self, probes: pa.Table, name_lengths: np.ndarray, thresholds: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Find the pairs with enough character overlap to reach their similarity threshold.

        Return each pair's name index, entry index and overlap, and the number of postings read per name.
        """
        entry_lengths, starts = np.unique(self._texts.lengths, return_index=True)
        total_lengths = name_lengths[:, None] + entry_lengths
        min_overlap = (thresholds[:, None] * total_lengths / 2).astype(np.int64)
        min_overlap += 2.0 * min_overlap / total_lengths < thresholds[:, None]
        # Among entries of the same length, those with enough remaining characters sort first.
        counts = np.maximum(
            np.searchsorted(
                self._order,
                (entry_lengths << 32) + entry_lengths - min_overlap,
                "right",
            )
            - starts,
            0,
        )
        counts[min_overlap > (name_lengths - probes["_place"].to_numpy())[:, None]] = 0
        postings_read, (_, entry_idx) = counts.sum(axis=1), _expand_ranges(
            np.tile(starts, len(name_lengths)), counts.ravel()
        )

        masks, earlier_masks, rare_counts = (
            probes[column].to_numpy() for column in ("_mask", "_earlier", "_rare")
        )
        shared_bits = (
            masks.view(np.uint64).repeat(postings_read) & self._masks[entry_idx]
        )
        overlap = np.bitwise_count(shared_bits)
        min_overlap = min_overlap.astype(np.int32).repeat(counts.ravel())
        candidates = np.flatnonzero(
            overlap + rare_counts.repeat(postings_read) >= min_overlap
        )
        name_idx = np.arange(len(name_lengths)).repeat(postings_read)[candidates]
        entry_idx = entry_idx[candidates]
        overlap = overlap[candidates] + np.minimum(
            rare_counts[name_idx], self._rare[entry_idx]
        )
        # Skip pairs that share an earlier token, since they are compared in a block of that token.
        is_new = (overlap >= min_overlap[candidates]) & (
            shared_bits[candidates] & earlier_masks.view(np.uint64)[name_idx] == 0
        )
        return name_idx[is_new], entry_idx[is_new], overlap[is_new], postings_read

    def _subsequences(
        self, names: _EncodedTexts, name_idx: np.ndarray, entry_idx: np.ndarray
    ) -> np.ndarray:
        """Return an upper bound on each pair's LCS length. Names must be sorted by descending length.

        Uses one machine word per pair (Hyyrö, "Bit-Parallel LCS-length Computation Revisited", 2004).
        Entry characters that do not fit in that word are assumed to match.
        """
        lengths = names.lengths[name_idx]
        bucket_offsets = names.codes % _CHAR_BUCKETS * len(self._entries)
        state = np.full(len(name_idx), np.iinfo(np.uint64).max)
        pair_counts = np.bincount(name_idx, minlength=len(names.lengths))
        for position in range(lengths.max(initial=0)):
            is_active = names.lengths > position
            offsets = bucket_offsets[names.starts[is_active] + position].repeat(
                pair_counts[is_active]
            )
            active_state = state[: len(offsets)]
            match_bits = active_state & self._bits[offsets + entry_idx[: len(offsets)]]
            np.bitwise_or(
                active_state + match_bits, active_state - match_bits, out=active_state
            )
        overflow_lengths = np.maximum(self._texts.lengths - _WORD_BITS, 0)
        return np.minimum(
            np.bitwise_count(~state) + overflow_lengths[entry_idx], lengths
        )

    def _matched(
        self, names: _EncodedTexts, name_idx: np.ndarray, entry_idx: np.ndarray
    ) -> np.ndarray:
        """Count matched characters per pair: take the first longest common substring, then repeat on either side.

        A cell is a name position and an entry position with equal characters; its run length is the length of the
        common substring starting there. Each iteration selects the longest run in every region, then splits the
        region into the cells before that run and those after it.
        """
        pair_idx, name_pos = _expand_ranges(
            names.starts[name_idx], names.lengths[name_idx]
        )
        search_keys = entry_idx[pair_idx] << _CODE_POINT_BITS | names.codes[name_pos]
        low, high = (
            np.searchsorted(self._characters, search_keys, side)
            for side in ("left", "right")
        )
        key_idx, char_idx = _expand_ranges(low, high - low)
        pair_idx, name_pos, entry_pos = (
            pair_idx[key_idx],
            name_pos[key_idx],
            self._offsets[char_idx],
        )
        run_lengths, active = np.zeros(len(pair_idx), np.int64), np.arange(
            len(pair_idx)
        )
        while len(active):
            run_lengths[active] += 1
            active = active[
                names.codes[name_pos[active] + run_lengths[active]]
                == self._texts.codes[entry_pos[active] + run_lengths[active]]
            ]

        match_counts, region = np.zeros(len(name_idx)), pair_idx
        while num_cells := len(region):
            is_region_start = np.diff(region, prepend=-1) != 0
            region = np.cumsum(is_region_start) - 1
            longest = (
                -np.maximum.reduceat(
                    run_lengths * num_cells - np.arange(num_cells),
                    np.flatnonzero(is_region_start),
                )
                % num_cells
            )
            match_counts += np.bincount(
                pair_idx[longest], run_lengths[longest], len(name_idx)
            )
            deltas = (
                name_pos - name_pos[longest][region],
                entry_pos - entry_pos[longest][region],
            )
            max_lengths, is_after = (
                -np.maximum(*deltas),
                np.minimum(*deltas) >= run_lengths[longest][region],
            )
            run_lengths = np.where(
                is_after, run_lengths, np.minimum(run_lengths, max_lengths)
            )
            pair_idx, name_pos, entry_pos, run_lengths, region = (
                values[run_lengths > 0]
                for values in (
                    pair_idx,
                    name_pos,
                    entry_pos,
                    run_lengths,
                    2 * region + is_after,
                )
            )
        return match_counts


def _iter_candidates_best_first(
    pairs: np.ndarray,
    name_idx: np.ndarray,
    upper_bounds: np.ndarray,
    best_ratios: np.ndarray,
    margin: float,
) -> Iterator[np.ndarray]:
    """Yield batches of candidate pairs, starting with the highest upper bounds for each name.

    The caller updates ``best_ratios`` in place between batches; pairs that can no longer reach it are pruned.
    """
    is_viable = upper_bounds >= best_ratios[name_idx]
    while is_viable.any():
        pairs = pairs[is_viable]
        name_idx = name_idx[is_viable]
        upper_bounds = upper_bounds[is_viable]
        max_bounds = np.zeros(len(best_ratios))
        np.maximum.at(max_bounds, name_idx, upper_bounds)
        in_batch = upper_bounds >= max_bounds[name_idx] - margin
        yield pairs[in_batch]
        is_viable = ~in_batch & (upper_bounds >= best_ratios[name_idx])
        margin = 3 * margin


def _expand_ranges(
    starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand ranges into parallel arrays of range indices and positions."""
    offsets = (starts - np.cumsum(sizes) + sizes).repeat(sizes)
    return np.arange(len(sizes)).repeat(sizes), offsets + np.arange(len(offsets))


def _batch_pairs(
    pairs: np.ndarray, max_cells_per_pair: np.ndarray
) -> Iterator[np.ndarray]:
    batch_starts = np.flatnonzero(
        np.diff(np.cumsum(max_cells_per_pair) // _CELLS_PER_BATCH, prepend=-1)
    )
    return (pairs[start:stop] for start, stop in pairwise([*batch_starts, len(pairs)]))
