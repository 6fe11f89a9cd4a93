"""Per-shard posting lists and block-max WAND top-k retrieval (Ding and Suel, 2011).

A query's threshold is its k-th best score so far. A document is scored only if it passes the weak AND test:
the sum of its terms' upper bounds must reach the threshold. Long lists use their block maximum as the bound.
Short lists have too few postings per block to be worth skipping, so their exact scores are used instead.
Rather than advancing a cursor from pivot to pivot, this implementation tests a whole block against many
queries at once, reads the long lists only for queries with a passing document, and raises their thresholds
before the next block. Pruning runs in single precision with a tolerance for rounding error, and the few
remaining candidates are rescored exactly.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lapsecast.llm.batches import (
    PUNCTUATION_SPLIT_TABLE,
    to_list_array,
    expand_ranges,
    hash_strings,
    sizes_to_offsets,
    split_words,
)

POSTINGS_SCHEMA = """ids array<bigint>, lengths array<bigint>, terms array<bigint>, sizes array<int>,
    rows binary, counts binary"""
_ROW_BITS = 13
MAX_SHARD_ROWS = 1 << _ROW_BITS
MAX_QUERY_ROWS = 1 << 16
BLOCK_ROWS = 256
# Replaces null ids with the largest int64, so they sort last in ties.
NULL_ID_SENTINEL = 2**63 - 1
# Scores are integer multiples of this unit, so sums are exact in any order and identical documents tie across shards.
SCORE_UNIT = 2.0**-32

_QUERY_BATCH_SIZE = 512
_MAX_LONG_LISTS = 1024
# A posting list is long if it covers more than this fraction of all query-document pairs.
_LONG_LIST_FRACTION = 1 / 250
# Upper bound on the combined relative error of two single-precision sums over the long lists.
_ROUNDING_TOLERANCE = 4 * _MAX_LONG_LISTS * 2.0**-24


@dataclass(frozen=True)
class Postings:
    """An inverted index. Sorted term ``terms[i]`` has ``sizes[i]`` postings in ``rows``, with frequencies in ``counts``."""

    ids: np.ndarray
    lengths: np.ndarray
    terms: np.ndarray
    sizes: np.ndarray
    rows: np.ndarray
    counts: np.ndarray

    @classmethod
    def invert(cls, batch: pa.RecordBatch) -> "Postings":
        """Index ``id`` and ``text``. Rows are sorted by ``cluster``, then longest first, to tighten the block bounds."""
        text_sizes = pc.binary_length(batch["text"])
        batch = batch.append_column("size", text_sizes).sort_by(
            [("cluster", "ascending"), ("size", "descending")]
        )
        words = split_words(batch["text"], PUNCTUATION_SPLIT_TABLE)
        terms, term_indices = np.unique(
            hash_strings(words.vocabulary).view(np.int64), return_inverse=True
        )
        pair_keys, counts = np.unique(
            term_indices[words.codes] * len(batch) + words.rows, return_counts=True
        )
        return cls(
            batch["id"].fill_null(NULL_ID_SENTINEL).to_numpy(),
            np.bincount(words.rows, minlength=len(batch)),
            terms,
            np.bincount(pair_keys // len(batch)).astype(np.int32),
            (pair_keys % len(batch)).astype(np.uint16),
            counts.astype(np.min_scalar_type(counts.max(initial=0))),
        )

    def to_row(self) -> pa.RecordBatch:
        """Serialize the index to a single row with schema :data:`POSTINGS_SCHEMA`."""
        columns = {
            name: to_list_array(values, [len(values)])
            for name, values in vars(self).items()
        }
        return pa.record_batch(
            {
                **columns,
                "rows": [self.rows.tobytes()],
                "counts": [self.counts.tobytes()],
            }
        )

    @classmethod
    def from_row(cls, row: pa.StructScalar) -> "Postings":
        """Deserialize a row written by :meth:`to_row`."""
        arrays = (
            row[name].values.to_numpy() for name in ("ids", "lengths", "terms", "sizes")
        )
        rows = np.frombuffer(row["rows"].as_buffer(), np.uint16)
        counts = row["counts"].as_buffer()
        return cls(
            *arrays,
            rows,
            np.frombuffer(counts, f"u{len(counts) // len(rows) if len(counts) else 1}"),
        )


@dataclass(frozen=True)
class BM25:
    """The BM25 scoring function, with corpus-wide statistics."""

    documents: int
    mean_length: float
    k1: float
    b: float

    def idf(self, doc_freqs: np.ndarray) -> np.ndarray:
        """Return the inverse document frequency of each term; always positive."""
        return np.log1p((self.documents - doc_freqs + 0.5) / (doc_freqs + 0.5))

    def term_scores(
        self, idf: np.ndarray, term_freqs: np.ndarray, doc_lengths: np.ndarray
    ) -> np.ndarray:
        """Return each term's contribution to its document's score, in units of :data:`SCORE_UNIT`."""
        length_norm = self.k1 * (1 - self.b + self.b * doc_lengths / self.mean_length)
        return np.ceil(
            idf * term_freqs * (self.k1 + 1) / (term_freqs + length_norm) / SCORE_UNIT
        )


class TopK:
    """The running top-k ``scores`` and document ``ids`` for a block of queries, across all shards searched so far."""

    def __init__(self, queries: Postings, doc_freqs: np.ndarray, k: int, bm25: BM25):
        self.queries = queries
        self.idf = bm25.idf(doc_freqs)
        self.k = k
        self.bm25 = bm25
        order = np.argsort(queries.rows, kind="stable")
        self._asker = queries.rows[order].astype(np.int64)
        self._asked = np.repeat(
            np.arange(len(queries.terms), dtype=np.int32), queries.sizes
        )[order]
        self.scores = np.zeros((len(queries.ids), k))
        self.ids = np.full((len(queries.ids), k), NULL_ID_SENTINEL)
        self.blocks_seen = self.blocks_scored = 0

    def search(self, shard: Postings) -> None:
        """Search one shard and merge its documents into the running top k."""
        if not len(shard.terms) or not len(self.queries.terms):
            return
        lists = _ScoredLists(shard, self.queries, self.idf, self.bm25)
        for start in range(0, len(self.scores), _QUERY_BATCH_SIZE):
            end = min(start + _QUERY_BATCH_SIZE, len(self.scores))
            entries = slice(*np.searchsorted(self._asker, [start, end]))
            short_scores, long_mask = lists.open(
                self._asker[entries] - start, self._asked[entries], end - start
            )
            self._admit(
                slice(start, end),
                *self._sweep(lists, short_scores, long_mask, self.scores[start:end]),
                shard.ids,
            )

    def _sweep(
        self,
        lists: "_ScoredLists",
        short_scores: np.ndarray,
        long_mask: np.ndarray,
        top_scores: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, row and exact score of every top-k candidate."""

        def compute_thresholds(scores: np.ndarray) -> np.ndarray:
            return np.maximum(scores[:, -self.k] * (1 - _ROUNDING_TOLERANCE), 0.5)

        # Short-list scores are lower bounds on the full scores, so their block maxima can raise the initial thresholds.
        top_scores = top_scores.astype(np.float32)
        short_maxima = short_scores.max(axis=2)
        thresholds = compute_thresholds(
            np.partition(np.hstack([top_scores, short_maxima]), -self.k)
        )
        upper_bounds = long_mask @ lists.block_maxima + short_maxima
        candidates = []
        for block, slot_range in enumerate(lists.present):
            active = np.flatnonzero(upper_bounds[:, block] >= thresholds)
            self.blocks_seen, self.blocks_scored = self.blocks_seen + len(
                top_scores
            ), self.blocks_scored + len(active)
            scores = (
                long_mask[active, slot_range] @ lists.panels[block, :, slot_range].T
            )
            is_competitive = (
                scores.max(axis=1) + short_maxima[active, block] >= thresholds[active]
            )
            active = active[is_competitive]
            scores = scores[is_competitive] + short_scores[active, block].astype(
                np.float32
            )
            top_scores[active] = np.partition(
                np.hstack([top_scores[active], scores]), -self.k
            )[:, -self.k :]
            thresholds[active] = np.maximum(
                compute_thresholds(top_scores[active]), thresholds[active]
            )
            queries, rows = np.divmod(
                np.flatnonzero(scores >= thresholds[active, None]), BLOCK_ROWS
            )
            candidates.append(
                (active[queries], rows + block * BLOCK_ROWS, scores[queries, rows])
            )

        queries, rows, scores = map(np.concatenate, zip(*candidates))
        queries, rows = (
            values[scores >= thresholds[queries]] for values in (queries, rows)
        )
        exact_scores = short_scores.reshape(len(top_scores), -1)[queries, rows]
        for start in range(0, len(rows), BLOCK_ROWS):
            chunk = slice(start, start + BLOCK_ROWS)
            exact_scores[chunk] += np.vecdot(
                long_mask[queries[chunk]], lists.long_scores[rows[chunk]]
            )
        return queries, rows, exact_scores

    def _admit(
        self,
        batch: slice,
        queries: np.ndarray,
        rows: np.ndarray,
        scores: np.ndarray,
        ids: np.ndarray,
    ) -> None:
        query_indices = np.arange(batch.stop - batch.start)
        queries = np.concatenate([np.repeat(query_indices, self.k), queries])
        scores = np.append(self.scores[batch], scores)
        ids = np.append(self.ids[batch], ids[rows])
        order = np.lexsort((ids, -scores, queries))
        top_indices = order[
            np.searchsorted(queries[order], query_indices)[:, None] + np.arange(self.k)
        ]
        self.scores[batch], self.ids[batch] = scores[top_indices], ids[top_indices]


class _ScoredLists:
    """A shard's posting lists for the terms in a block of queries, with BM25 scores in place of term frequencies."""

    def __init__(self, shard: Postings, queries: Postings, idf: np.ndarray, bm25: BM25):
        positions = np.minimum(
            np.searchsorted(shard.terms, queries.terms), len(shard.terms) - 1
        )
        sizes = np.where(
            shard.terms[positions] == queries.terms, shard.sizes[positions], 0
        ).astype(np.int64)
        terms, postings = map(
            np.concatenate,
            zip(*expand_ranges(sizes_to_offsets(shard.sizes)[positions], sizes)),
        )
        rows = shard.rows[postings]
        scores = bm25.term_scores(
            idf[terms], shard.counts[postings], shard.lengths[rows]
        )
        # Pack each list into one binary value of scores, with rows in the low bits, so Arrow can gather it in one copy.
        entries = (scores.astype(np.int64) << _ROW_BITS) | rows
        buffers = [
            None,
            pa.py_buffer(8 * sizes_to_offsets(sizes)),
            pa.py_buffer(entries),
        ]
        self.sizes = sizes
        self.lists = pa.Array.from_buffers(pa.large_binary(), len(sizes), buffers)

        long_terms = np.flatnonzero(
            sizes * queries.sizes
            > max(1, _LONG_LIST_FRACTION * len(shard.ids) * len(queries.ids))
        )
        long_terms = long_terms[
            np.argsort(-sizes[long_terms] * queries.sizes[long_terms])[:_MAX_LONG_LISTS]
        ]
        # Sort by median posting so that lists with postings in the same block get nearby slots.
        long_terms = long_terms[
            np.argsort(
                rows[sizes_to_offsets(sizes)[long_terms] + sizes[long_terms] // 2]
            )
        ]
        self.slots = np.full(len(queries.terms), -1)
        self.slots[long_terms] = np.arange(len(long_terms))
        num_blocks = -(-len(shard.ids) // BLOCK_ROWS)
        slots = self.slots[terms]
        self.long_scores = np.zeros((num_blocks * BLOCK_ROWS, len(long_terms)))
        self.long_scores[rows[slots >= 0], slots[slots >= 0]] = scores[slots >= 0]
        self.panels = self.long_scores.astype(np.float32).reshape(
            num_blocks, BLOCK_ROWS, len(long_terms)
        )
        self.block_maxima = self.panels.max(axis=1).T
        slots_by_block = map(np.flatnonzero, self.block_maxima.T)
        self.present = [
            slice(nonzero[0], nonzero[-1] + 1) if len(nonzero) else slice(0)
            for nonzero in slots_by_block
        ]

    def open(
        self, query_indices: np.ndarray, terms: np.ndarray, queries: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the short-list scores by query, block and row, and a mask of the long lists each query uses."""
        slots = self.slots[terms]
        long_mask = np.zeros((queries, len(self.block_maxima)), np.float32)
        long_mask[query_indices[slots >= 0], slots[slots >= 0]] = 1
        is_short = (slots < 0) & (self.sizes[terms] > 0)
        short_terms = pa.array(terms[is_short])
        offsets = np.searchsorted(
            query_indices[is_short], np.arange(queries + 1)
        ).tolist()
        short_scores = np.empty((queries, len(self.long_scores)))
        for query, (start, end) in enumerate(zip(offsets, offsets[1:])):
            query_lists = pc.call_function(
                "array_take", [self.lists, short_terms.slice(start, end - start)]
            )
            postings = np.frombuffer(query_lists.buffers()[2], np.int64)
            short_scores[query] = np.bincount(
                postings & (MAX_SHARD_ROWS - 1),
                postings >> _ROW_BITS,
                len(self.long_scores),
            )
        return short_scores.reshape(queries, -1, BLOCK_ROWS), long_mask
